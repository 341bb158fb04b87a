-- uses: csv_fields
WITH header AS (
    SELECT generate_subscripts(names, 1) AS place, unnest(names) AS column_name
    FROM (SELECT arg_min(fields, load_seq) AS names FROM csv_fields WHERE line_no = 1)
),
cells AS (
    SELECT
        *,
        regexp_full_match(text, '-?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL AS is_integer,
        regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number
    FROM (SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS text FROM csv_fields WHERE line_no > 1)
),
counts AS (
    SELECT
        (place - 1)::INTEGER AS position,
        column_name,
        (SELECT count(*) FROM csv_fields WHERE line_no > 1) - count(text) AS missing,
        count(*) FILTER (is_integer) AS integers,
        count(*) FILTER (is_number AND NOT is_integer) AS fractions,
        count(*) FILTER (NOT is_number) AS texts,
        count(TRY_CAST(text AS INTEGER)) AS narrow
    FROM header LEFT JOIN cells USING (place)
    GROUP BY place, column_name
)
SELECT
    position,
    column_name,
    CASE
        WHEN texts > 0 OR integers + fractions = 0 THEN 'string'
        WHEN fractions > 0 THEN 'double'
        WHEN narrow = integers THEN 'int'
        ELSE 'bigint'
    END AS inferred_type,
    missing, integers, fractions, texts
FROM counts
