SELECT user_id, first_name, last_name, gender, level, coalesce(bool_or(page = 'NextSong'), false) AS from_play
FROM activity_log
WHERE user_id IS NOT NULL
GROUP BY ALL
