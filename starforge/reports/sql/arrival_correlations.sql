-- uses: arrivals_by_state
SELECT
    unnest(['total_population', 'foreign_born', 'average_household_size']) AS measure,
    count(*) AS states,
    unnest([
        nullif(corr(arrivals, total_population), 'NaN'),
        nullif(corr(arrivals, foreign_born), 'NaN'),
        nullif(corr(arrivals, average_household_size), 'NaN')
    ]) AS correlation
FROM arrivals_by_state
