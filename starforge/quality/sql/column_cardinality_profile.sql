-- uses: arrival_cells
SELECT
    column_name,
    count(*) AS distinct_values,
    max(copies) AS top_rows,
    bool_and(copies = 1 AND NOT is_missing) AS is_key
FROM (
    SELECT column_name, is_missing, count(*) AS copies
    FROM arrival_cells
    GROUP BY
        column_name,
        is_missing,
        CASE WHEN type = 'DOUBLE' AND text = '-0.0' THEN '0.0' WHEN NOT is_missing THEN text END
)
GROUP BY column_name
