-- uses: dated_arrivals
SELECT arr_date, i94port AS port_code, count(DISTINCT cicid) AS arrivals
FROM dated_arrivals
WHERE cicid IS NOT NULL AND arr_date IS NOT NULL
GROUP BY ALL
