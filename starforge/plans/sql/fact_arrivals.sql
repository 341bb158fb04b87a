-- uses: clean_arrivals, visa_type_dimension
SELECT
    cicid AS id, i94yr AS year, i94mon AS month, i94cit AS birth_country_code, i94res AS residence_code,
    i94port AS port_code, arrdate, i94mode AS arr_mode, i94addr AS state, depdate AS dep_date, i94bir AS age,
    i94visa AS visa_code, count, dtadfile, visapost AS visa_post, occup, entdepa AS arr_flag, entdepd AS dep_flag,
    entdepu, matflag AS match_flag, biryear AS birth_year, dtaddto AS stay_until, gender, insnum, airline,
    admnum AS adm_num, fltno AS flight_num, visa_type_id, arr_date
FROM clean_arrivals LEFT JOIN visa_type_dimension ON visa_type = visatype
