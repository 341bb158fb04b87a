-- The history that the forecast is fitted to.
-- uses: clean_arrivals
SELECT i94port AS port_code, arr_date, count(*) AS arrivals
FROM clean_arrivals
WHERE i94port IS NOT NULL AND arr_date IS NOT NULL
GROUP BY ALL
