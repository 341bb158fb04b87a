-- uses: clean_arrivals
WITH stays AS (
    SELECT
        visatype,
        DATE '1960-01-01' + floor(nullif(depdate, 0))::INTEGER AS left_on,
        CASE WHEN left_on >= arr_date THEN left_on - arr_date END AS nights,
        CASE WHEN regexp_full_match(dtaddto, '\d{8}') THEN try_strptime(dtaddto, '%m%d%Y') END AS allowed_until
    FROM clean_arrivals
)
SELECT
    visatype AS visa_type,
    count(*) AS arrivals,
    count(nights) AS complete_stays,
    avg(nights) AS mean_days,
    median(nights) AS median_days,
    count(nights) FILTER (left_on > allowed_until AND year(allowed_until) > 0) AS overstays
FROM stays
GROUP BY visatype
