-- One row per cell of the raw arrivals.
SELECT *, text IS NULL OR (type = 'DOUBLE' AND text LIKE '%nan') AS is_missing
FROM (
    SELECT load_seq, column_name, cell.type, cell.text
    FROM (
        UNPIVOT (
            SELECT
                load_seq,
                {'type': typeof(COLUMNS(* EXCLUDE load_seq)), 'text': COLUMNS(* EXCLUDE load_seq)::VARCHAR} AS "\0"
            FROM arrivals
        ) ON COLUMNS(* EXCLUDE load_seq) INTO NAME column_name VALUE cell
    )
)
