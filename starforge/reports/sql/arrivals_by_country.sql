-- uses: clean_arrivals, code_labels_parse
SELECT
    i94res AS residence_code,
    (
        SELECT min(label) FROM code_labels_parse WHERE format_name = 'i94cntyl' AND TRY_CAST(code AS DOUBLE) = i94res
    ) AS country,
    count(*) AS arrivals,
    count(*) FILTER (i94visa = 1) AS business,
    count(*) FILTER (i94visa = 2) AS pleasure,
    count(*) FILTER (i94visa = 3) AS student,
    count(*) - business - pleasure - student AS other_visa,
    avg(i94bir) FILTER (i94bir >= 0) AS mean_age
FROM clean_arrivals
GROUP BY i94res
