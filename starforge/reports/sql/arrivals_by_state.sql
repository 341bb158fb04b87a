-- uses: clean_arrivals, clean_demographics
SELECT *, 1000 * states.arrivals / nullif(total_population, 0) AS arrivals_per_1000
FROM (
    SELECT
        state_code,
        count(*) AS cities,
        sum(total_population)::BIGINT AS total_population,
        sum(foreign_born)::BIGINT AS foreign_born,
        avg(average_household_size) AS average_household_size,
        (SELECT count(*) FROM clean_arrivals WHERE i94addr = state_code) AS arrivals
    FROM (SELECT DISTINCT ON (city, state_code) * FROM clean_demographics ORDER BY load_seq)
    GROUP BY state_code
) AS states
