-- uses: dated_arrivals, missing_value_profile, demographics_dimension_build
WITH widths AS (
    SELECT
        table_name,
        count(*)::INTEGER AS columns_before,
        (count(*) FILTER (NOT sparse))::INTEGER AS columns_after,
        coalesce(list(column_name ORDER BY column_name) FILTER (sparse), []) AS dropped
    FROM missing_value_profile
    GROUP BY table_name
),
losses AS (
    SELECT
        'arrivals' AS table_name,
        count(*) AS rows_before,
        count(DISTINCT cicid) AS rows_after,
        count(cicid) - count(DISTINCT cicid) AS duplicate_rows
    FROM dated_arrivals
    UNION ALL
    SELECT
        'city_demographics',
        count(*),
        (SELECT count(*) FROM demographics_dimension_build),
        count(*) - count(DISTINCT [
            if('city' IN dropped, NULL, city),
            if('race' IN dropped, NULL, race),
            if('state_code' IN dropped, NULL, state_code)
        ])
    FROM city_demographics JOIN widths ON table_name = 'city_demographics'
)
SELECT
    table_name, rows_before, rows_after, duplicate_rows, rows_before - rows_after - duplicate_rows AS incomplete_rows,
    columns_before, columns_after, coalesce(array_to_string(dropped, ','), '') AS dropped_columns
FROM losses JOIN widths USING (table_name)
