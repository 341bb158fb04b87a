-- uses: dated_arrivals
SELECT DISTINCT ON (i94yr, i94mon, cicid)
    i94yr AS year, i94mon AS month, cicid AS id, arr_date, i94port AS port_code, i94addr AS state, visatype AS visa_type
FROM dated_arrivals
WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL AND cicid IS NOT NULL
ORDER BY load_seq
