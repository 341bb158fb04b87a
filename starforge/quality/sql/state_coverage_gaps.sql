-- uses: clean_arrivals, clean_demographics
SELECT i94addr AS state, count(*) AS arrivals, count(*) / (SELECT count(*) FROM clean_arrivals) AS share
FROM clean_arrivals ANTI JOIN clean_demographics ON state_code = i94addr
WHERE i94addr IS NOT NULL
GROUP BY i94addr
