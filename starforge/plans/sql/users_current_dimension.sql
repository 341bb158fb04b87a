-- uses: plays
SELECT
    user_id,
    first(first_name ORDER BY ts NULLS FIRST, load_seq) AS first_name,
    first(last_name ORDER BY ts NULLS FIRST, load_seq) AS last_name,
    first(gender ORDER BY ts NULLS FIRST, load_seq) AS gender,
    last(level ORDER BY ts NULLS FIRST, load_seq) AS level
FROM plays
WHERE user_id IS NOT NULL
GROUP BY user_id
