-- uses: census_cells, missing_value_profile
WITH sparse AS (
    SELECT coalesce(list(column_name), []) AS names
    FROM missing_value_profile
    WHERE table_name = 'city_demographics' AND sparse
),
kept AS (SELECT if(alias(COLUMNS(d.*)) IN names, NULL, COLUMNS(d.*)) AS "\0" FROM city_demographics AS d, sparse),
incomplete AS (SELECT load_seq FROM census_cells, sparse WHERE is_missing AND column_name NOT IN names)
SELECT * EXCLUDE (load_seq), row_number() OVER (ORDER BY city, state_code, race) AS id
FROM (SELECT DISTINCT ON (city, race, state_code) * FROM kept ORDER BY load_seq)
WHERE load_seq NOT IN (SELECT load_seq FROM incomplete)
