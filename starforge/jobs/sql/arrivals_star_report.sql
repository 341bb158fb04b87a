-- uses: clean_arrivals, port_entries, arrivals_by_state
SELECT
    totals.*, total_population, foreign_born, 1000 * totals.arrivals / nullif(total_population, 0) AS arrivals_per_1000
FROM (
    SELECT
        i94addr AS state,
        year(arr_date)::INTEGER AS arr_year,
        month(arr_date)::INTEGER AS arr_month,
        visatype AS visa_type,
        count(*) AS arrivals,
        count(port_code) AS local_entries
    FROM clean_arrivals
    LEFT JOIN (SELECT DISTINCT port_code, state AS listed FROM port_entries) ON port_code = i94port AND listed = i94addr
    GROUP BY ALL
) AS totals
LEFT JOIN arrivals_by_state ON state_code = state
