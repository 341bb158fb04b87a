-- uses: clean_arrivals
SELECT
    arrdate,
    arr_date,
    day(arr_date)::INTEGER AS arr_day,
    week(arr_date)::INTEGER AS arr_week,
    month(arr_date)::INTEGER AS arr_month,
    year(arr_date)::INTEGER AS arr_year,
    (dayofweek(arr_date) + 1)::INTEGER AS arr_weekday,
    row_number() OVER (ORDER BY arrdate NULLS FIRST) AS id
FROM (SELECT DISTINCT arrdate, arr_date FROM clean_arrivals)
