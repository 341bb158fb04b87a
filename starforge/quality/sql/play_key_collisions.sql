-- uses: fact_plays_hashed
SELECT
    songplay_id,
    count(DISTINCT load_seq) AS plays,
    count(*) AS fact_rows,
    CASE count(DISTINCT load_seq) WHEN count(*) THEN 'same_second' WHEN 1 THEN 'many_matches' ELSE 'both' END AS cause
FROM fact_plays_hashed
GROUP BY songplay_id
HAVING count(*) > 1
