-- uses: plays
SELECT artist, song, count(*) AS plays, (sum(count(*)) OVER ())::BIGINT AS total_plays
FROM plays
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
QUALIFY count(*) * 1000 >= total_plays * 2
