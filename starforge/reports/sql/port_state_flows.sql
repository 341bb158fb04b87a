-- uses: clean_arrivals, port_entries
SELECT
    i94port AS port_code, i94addr AS state, p.city AS port_city, p.state AS port_state,
    count(*) AS arrivals, count(*) / sum(count(*)) OVER (PARTITION BY i94port) AS share
FROM clean_arrivals
LEFT JOIN (SELECT DISTINCT ON (port_code) * FROM port_entries ORDER BY line_no) AS p ON p.port_code = i94port
GROUP BY i94port, i94addr, p.city, p.state
