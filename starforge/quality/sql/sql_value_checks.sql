-- uses: plays
WITH cells(check_name, observed, expected, passing_text, has_row) AS (
    SELECT 'greatest_level', max(level), 'paid', 'paid', true FROM plays
    UNION ALL SELECT 'first_day', min(played_at)::DATE::VARCHAR, '2018-11-01', '2018-11-01', true FROM plays
    UNION ALL
    SELECT 'last_hour', date_trunc('hour', max(played_at))::VARCHAR, '2019-01-31 23:00:00', '2019-01-31 23:00:00', true
    FROM plays
    UNION ALL SELECT 'users_known', (count(*) FILTER (user_id IS NULL) = 0)::VARCHAR, 'true', 'true', true FROM plays
    UNION ALL SELECT 'status_number', min(status)::VARCHAR, '200.0', '200', true FROM plays
    UNION ALL SELECT 'status_text', min(status)::VARCHAR, '200', 'no number equals a text', true FROM plays
    UNION ALL SELECT 'guest_user', max(user_id)::VARCHAR, NULL, NULL, true FROM activity_log WHERE auth = 'Logged Out'
    UNION ALL SELECT 'trial_level', max(level), NULL, NULL, count(*) > 0 FROM activity_log WHERE level = 'trial'
)
SELECT
    check_name, observed, expected,
    CASE WHEN NOT has_row THEN 'no_row' WHEN observed IS DISTINCT FROM passing_text THEN 'differs' ELSE 'passed' END
        AS outcome
FROM cells
