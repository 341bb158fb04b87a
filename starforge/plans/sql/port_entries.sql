-- The trimmed fields of each line of the port list after its header.
SELECT
    line_no,
    nullif(trim(split_part(line, ';', 1), ' '), '') AS port_code,
    nullif(trim(split_part(line, ';', 2), ' '), '') AS city,
    nullif(trim(split_part(line, ';', 3), ' '), '') AS state
FROM port_lines
WHERE line <> '' AND line_no > (SELECT min(line_no) FROM port_lines)
