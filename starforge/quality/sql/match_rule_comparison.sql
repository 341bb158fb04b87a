-- uses: plays
WITH per_play AS (
    SELECT
        count(title) AS title,
        count(*) FILTER (artist_name = artist) AS title_artist,
        count(*) FILTER (artist_name = artist AND round(duration) = round(length)) AS rounded,
        count(*) FILTER (artist_name = artist AND duration = length) AS exact
    FROM plays LEFT JOIN song_catalog ON title = song
    GROUP BY load_seq
)
SELECT
    rule,
    count(*) AS plays,
    count(*) FILTER (matches > 0) AS matched,
    count(*) FILTER (matches > 1) AS ambiguous,
    sum(CASE rule WHEN 'exact' THEN 1 WHEN 'rounded' THEN greatest(matches, 1) ELSE matches END)::BIGINT AS fact_rows
FROM (UNPIVOT per_play ON COLUMNS(*) INTO NAME rule VALUE matches)
GROUP BY rule
