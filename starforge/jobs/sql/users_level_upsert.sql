-- uses: plays
WITH batch AS (SELECT * FROM plays WHERE user_id IS NOT NULL),
firsts AS (SELECT DISTINCT ON (user_id) * FROM batch ORDER BY ts NULLS FIRST, load_seq),
lasts AS (SELECT DISTINCT ON (user_id) * FROM batch ORDER BY ts DESC NULLS LAST, load_seq DESC)
SELECT
    s.user_id, s.first_name, s.last_name, s.gender,
    if(l.user_id IS NULL, s.level, l.level) AS level,
    if(l.user_id IS NOT NULL AND l.level IS DISTINCT FROM s.level, 'updated', 'unchanged') AS change
FROM stored_users AS s LEFT JOIN lasts AS l ON l.user_id = s.user_id
UNION ALL
SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level, 'inserted'
FROM firsts AS f JOIN lasts AS l ON l.user_id = f.user_id
WHERE f.user_id NOT IN (SELECT user_id FROM stored_users)
