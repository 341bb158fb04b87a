-- The raw arrivals with null for NaN, and their day of arrival.
-- NaN is found by its text, since DuckDB rules out isnan() from Parquet statistics, which omit NaN.
SELECT *, DATE '1960-01-01' + floor(nullif(arrdate, 0))::INTEGER AS arr_date
FROM (
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)) AS "\0"
    FROM arrivals
)
