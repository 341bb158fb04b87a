-- uses: clean_arrivals
WITH stays AS (
    SELECT i94addr AS state, arr_date, DATE '1960-01-01' + floor(nullif(depdate, 0))::INTEGER AS left_on
    FROM clean_arrivals
    WHERE arr_date <= coalesce(left_on, arr_date)
)
SELECT
    state,
    stay_date,
    count(*) AS present,
    count(*) FILTER (arr_date = stay_date) AS arrived,
    count(*) FILTER (left_on = stay_date) AS departed,
    count(*) FILTER (left_on IS NULL) AS open_stays
FROM stays
JOIN (SELECT DISTINCT arr_date AS stay_date FROM stays) ON stay_date BETWEEN arr_date AND coalesce(left_on, stay_date)
GROUP BY ALL
