-- The true stays whose quantiles are estimated.
-- uses: clean_arrivals
SELECT i94port AS port_code, list(depdate - arrdate ORDER BY depdate - arrdate) AS stays
FROM clean_arrivals
WHERE arrdate <> 0 AND depdate <> 0 AND depdate >= arrdate
GROUP BY i94port
