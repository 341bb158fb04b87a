-- uses: arrival_cells, census_cells
SELECT
    table_name,
    column_name,
    CASE type WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE 'string' END AS data_type,
    count(*) FILTER (is_missing) AS missing,
    100 * missing / count(*) AS percent_missing,
    missing * 100 > count(*) * 70 AS sparse,
    missing * 1000 > count(*) AS notable,
    row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, column_name)::INTEGER AS position
FROM (SELECT 'arrivals' AS table_name, * FROM arrival_cells UNION ALL SELECT 'city_demographics', * FROM census_cells)
GROUP BY table_name, column_name, type
