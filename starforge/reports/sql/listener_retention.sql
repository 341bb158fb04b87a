-- uses: plays
WITH weeks AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT user_id, date_trunc('week', played_at)::DATE AS week FROM plays)
    WHERE week IS NOT NULL AND user_id IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY cohort_week)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS week_offset,
    count(DISTINCT user_id) AS listeners,
    cohort_size,
    listeners / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
