-- Files are cut into tokens, and tokens into statements at semicolons.
WITH tokens AS (
    SELECT source_file, generate_subscripts(found, 1) AS place, unnest(found) AS token
    FROM (
        SELECT source_file, regexp_extract_all(content, '(?s)/\*.*?\*/|''(?:[^'']|'''')*''|[=;/]|[^\s=;''/]+') AS found
        FROM label_files
    )
),
neighbours AS (
    SELECT
        *,
        count(*) FILTER (token = ';') OVER in_file AS statement,
        lag(token) OVER in_file AS token_before,
        lead(token) OVER in_file AS token_after
    FROM tokens
    WHERE NOT starts_with(token, '/*')
    WINDOW in_file AS (PARTITION BY source_file ORDER BY place)
)
SELECT
    source_file,
    ltrim(arg_min(token_after, place) FILTER (lower(token) = 'value') OVER so_far, '$') AS format_name,
    trim(replace(if(token_before LIKE '''%', token_before[2:-2], token_before), '''''', ''''), ' ') AS code,
    trim(replace(token_after[2:-2], '''''', ''''), ' ') AS label
FROM neighbours
WINDOW so_far AS (PARTITION BY source_file, statement ORDER BY place)
QUALIFY token = '=' AND token_after LIKE '''%' AND format_name IS NOT NULL
