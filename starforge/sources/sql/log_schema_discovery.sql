-- uses: json_lines
WITH entries AS (
    SELECT entry.key AS field, arg_max(entry.type, entry.id) AS type, arg_max(entry.value::VARCHAR, entry.id) AS text
    FROM json_lines, json_each(record) AS entry
    WHERE dataset = 'log' AND regexp_full_match(source_file, 'log_data/[^/]*/[^/]*/[^/]*\.json')
    GROUP BY place, entry.key
),
counts AS (
    SELECT
        field,
        count(*) AS present,
        count(*) FILTER (type = 'NULL') AS nulls,
        count(*) FILTER (type = 'VARCHAR') AS strings,
        count(*) FILTER (regexp_full_match(text, '-?\d+')) AS integers,
        count(*) FILTER (type = 'DOUBLE' AND NOT regexp_full_match(text, '-?\d+')) AS fractions,
        count(*) FILTER (type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS others,
        list(DISTINCT type) FILTER (type <> 'NULL') AS types
    FROM entries
    GROUP BY field
)
SELECT
    field,
    CASE
        WHEN present = nulls THEN 'string'
        WHEN present = nulls + integers THEN 'bigint'
        WHEN present = nulls + integers + fractions THEN 'double'
        WHEN types = ['BOOLEAN'] THEN 'boolean'
        WHEN types = ['ARRAY'] THEN 'array'
        WHEN types = ['OBJECT'] THEN 'struct'
        ELSE 'string'
    END AS inferred_type,
    * EXCLUDE (field, types)
FROM counts
