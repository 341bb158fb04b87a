-- The label and features of the paid-level model.
-- uses: plays
SELECT
    user_id,
    last(level ORDER BY ts, load_seq) = 'paid' AS is_paid,
    ln(count(*)) AS log_plays,
    ln(count(DISTINCT session_id)) AS log_sessions,
    ln(count(DISTINCT played_at::DATE)) AS log_days
FROM plays
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid')
GROUP BY user_id
