-- uses: clean_arrivals
WITH months AS (
    SELECT i94addr AS state, date_trunc('month', arr_date)::DATE AS month_start, count(*) AS arrivals
    FROM clean_arrivals
    WHERE arr_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    coalesce(earlier.arrivals, 0) AS previous_arrivals,
    (this.arrivals - earlier.arrivals) / earlier.arrivals AS growth,
    (sum(this.arrivals) OVER (PARTITION BY this.state ORDER BY this.month_start))::BIGINT AS running_arrivals
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.state IS NOT DISTINCT FROM this.state AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
