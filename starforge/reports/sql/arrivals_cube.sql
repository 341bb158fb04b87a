-- uses: clean_arrivals
SELECT
    grouping(i94yr, i94mode, i94visa, gender)::INTEGER AS rolled_up,
    i94yr AS year, i94mon AS month, i94mode AS arr_mode, i94visa AS visa_code, gender,
    count(*) AS arrivals, count(DISTINCT i94port) AS ports
FROM clean_arrivals
GROUP BY GROUPING SETS ((i94yr, i94mon), ()), CUBE (i94mode, i94visa, gender)
HAVING count(*) > 0
