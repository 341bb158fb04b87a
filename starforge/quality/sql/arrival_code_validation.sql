-- uses: dated_arrivals, code_labels_parse
WITH numbers AS (
    SELECT 'i94cit' AS column_name, 'i94cntyl' AS list, i94cit AS used FROM dated_arrivals
    UNION ALL SELECT 'i94res', 'i94cntyl', i94res FROM dated_arrivals
    UNION ALL SELECT 'i94mode', 'i94model', i94mode FROM dated_arrivals
),
texts AS (
    SELECT 'i94port' AS column_name, 'i94prtl' AS list, i94port AS used FROM arrivals
    UNION ALL SELECT 'i94addr', 'i94addrl', i94addr FROM arrivals
)
SELECT column_name, code, count(*) AS row_count
FROM (
    SELECT column_name, if(used = floor(used), used::HUGEINT::VARCHAR, used::VARCHAR) AS code
    FROM numbers ANTI JOIN code_labels_parse AS l ON l.format_name = list AND TRY_CAST(l.code AS DOUBLE) = used
    UNION ALL
    SELECT column_name, used FROM texts ANTI JOIN code_labels_parse AS l ON l.format_name = list AND l.code = used
)
WHERE code IS NOT NULL
GROUP BY ALL
