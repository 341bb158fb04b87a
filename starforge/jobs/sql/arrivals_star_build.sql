-- uses: clean_arrivals, missing_value_profile
WITH sparse AS (
    SELECT coalesce(list(column_name), []) AS names FROM missing_value_profile WHERE table_name = 'arrivals' AND sparse
),
kept AS (
    SELECT if(replace(alias(COLUMNS(a.*)), 'arr_date', 'arrdate') IN names, NULL, COLUMNS(a.*)) AS "\0"
    FROM clean_arrivals AS a, sparse
)
SELECT
    cicid AS id, i94yr AS year, i94mon AS month, i94cit AS birth_country_code, i94res AS residence_code,
    i94port AS port_code, arrdate, i94mode AS arr_mode, i94addr AS state, depdate AS dep_date, i94bir AS age,
    i94visa AS visa_code, count, dtadfile, visapost AS visa_post, entdepa AS arr_flag, entdepd AS dep_flag,
    matflag AS match_flag, biryear AS birth_year, dtaddto AS stay_until, gender, airline, admnum AS adm_num,
    fltno AS flight_num,
    if(visatype IS NULL, NULL, dense_rank() OVER (ORDER BY visatype NULLS FIRST)) AS visa_type_id,
    arr_date, visatype AS visa_type
FROM kept
