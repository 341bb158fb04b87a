-- uses: plays
WITH loaded AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays WHERE user_id IS NOT NULL)
SELECT *, count(*) AS copies
FROM (
    SELECT 'replace' AS load_mode, * FROM loaded
    UNION ALL SELECT 'append', user_id, first_name, last_name, gender, level FROM stored_users
    UNION ALL SELECT 'append', * FROM loaded
    UNION ALL SELECT 'append', * FROM loaded
)
GROUP BY ALL
