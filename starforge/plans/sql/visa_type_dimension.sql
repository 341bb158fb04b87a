-- uses: clean_arrivals
SELECT
    visatype AS visa_type,
    row_number() OVER (ORDER BY visatype NULLS FIRST) AS visa_type_id,
    count(visatype) AS fact_rows
FROM clean_arrivals
GROUP BY visatype
