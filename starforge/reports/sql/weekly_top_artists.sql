-- uses: plays
WITH credited AS (
    SELECT date_trunc('week', played_at)::DATE AS week_start, min(artist_id) AS artist_id
    FROM plays JOIN song_catalog ON title = song AND artist_name = artist
    WHERE ts IS NOT NULL AND artist <> 'None' AND artist_id IS NOT NULL
    GROUP BY load_seq, played_at
),
chart AS (
    SELECT
        week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, artist_id)::INTEGER AS position,
        artist_id,
        count(*) AS plays
    FROM credited
    GROUP BY week_start, artist_id
)
SELECT this.*, earlier.position AS previous_position
FROM chart AS this
LEFT JOIN chart AS earlier ON earlier.artist_id = this.artist_id AND earlier.week_start = this.week_start - 7
WHERE this.position <= 10
