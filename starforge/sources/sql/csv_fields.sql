-- Each CSV line as a list of unquoted fields, and whether all its quotes are closed.
SELECT
    load_seq,
    line_no,
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda raw: nullif(if(raw LIKE '"%', replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"'), raw), '')
    ) AS fields,
    regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*|))+') AS is_closed
FROM event_csv_lines
