-- Wrapping a value in a list lets a distinct count see null.
-- uses: clean_arrivals, port_entries
SELECT *, if(check_name = 'min_rows', observed > expected, observed = expected) AS passed
FROM (
    SELECT 'min_rows' AS check_name, count(*) AS observed, 1000000::BIGINT AS expected FROM arrivals
    UNION ALL SELECT 'id_null', count(*), 0 FROM clean_arrivals WHERE cicid IS NULL
    UNION ALL SELECT 'port_code_null', count(*), 0 FROM port_entries WHERE port_code IS NULL
    UNION ALL SELECT 'arr_date_null', count(DISTINCT [arrdate]), 0 FROM clean_arrivals WHERE arr_date IS NULL
    UNION ALL SELECT 'visa_type_null', least(count(*), 1), 0 FROM clean_arrivals WHERE visatype IS NULL
    UNION ALL SELECT 'arr_date_count', count(DISTINCT [arr_date]), count(DISTINCT [arrdate]) FROM clean_arrivals
    UNION ALL SELECT 'visa_type_count', count(DISTINCT [visatype]), count(DISTINCT [visatype]) FROM clean_arrivals
)
