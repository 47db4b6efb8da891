-- The eight checks of the arrivals star.
WITH cleaned AS (
    SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "entdepa", "entdepd", "matflag", "biryear", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype"
    FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY "i94yr" DESC NULLS LAST, "i94mon" DESC NULLS LAST, "i94cit" DESC NULLS LAST, "i94res" DESC NULLS LAST, "i94port" DESC NULLS LAST, "arrdate" DESC NULLS LAST, "i94mode" DESC NULLS LAST, "i94addr" DESC NULLS LAST, "depdate" DESC NULLS LAST, "i94bir" DESC NULLS LAST, "i94visa" DESC NULLS LAST, "count" DESC NULLS LAST, "dtadfile" DESC NULLS LAST, "visapost" DESC NULLS LAST, "entdepa" DESC NULLS LAST, "entdepd" DESC NULLS LAST, "matflag" DESC NULLS LAST, "biryear" DESC NULLS LAST, "dtaddto" DESC NULLS LAST, "gender" DESC NULLS LAST, "airline" DESC NULLS LAST, "admnum" DESC NULLS LAST, "fltno" DESC NULLS LAST, "visatype" DESC NULLS LAST) AS rn
          FROM immigration_records WHERE cicid IS NOT NULL AND NOT isnan(cicid)) WHERE rn = 1),
visa AS (
    SELECT visa_type, CAST(row_number() OVER (ORDER BY visa_type NULLS FIRST) - 1 AS BIGINT) AS visa_type_id
    FROM (SELECT DISTINCT visatype AS visa_type FROM cleaned)),
fact AS (
    SELECT c."cicid" AS "id", c."i94yr" AS "year", c."i94mon" AS "month", c."i94cit" AS "birth_country_code", c."i94res" AS "residence_code", c."i94port" AS "port_code", c."arrdate" AS "arrdate", c."i94mode" AS "arr_mode", c."i94addr" AS "state", c."depdate" AS "dep_date", c."i94bir" AS "age", c."i94visa" AS "visa_code", c."count" AS "count", c."dtadfile" AS "dtadfile", c."visapost" AS "visa_post", c."entdepa" AS "arr_flag", c."entdepd" AS "dep_flag", c."matflag" AS "match_flag", c."biryear" AS "birth_year", c."dtaddto" AS "stay_until", c."gender" AS "gender", c."airline" AS "airline", c."admnum" AS "adm_num", c."fltno" AS "flight_num", v.visa_type_id, CASE WHEN c.arrdate IS NULL OR isnan(c.arrdate) OR c.arrdate = 0 THEN NULL ELSE DATE '1960-01-01' + CAST(floor(c.arrdate) AS INTEGER) END AS arr_date
    FROM cleaned c LEFT JOIN visa v ON c.visatype = v.visa_type),
date_dim AS (
    SELECT arrdate, arr_date, CAST(day(arr_date) AS INTEGER) AS arr_day, CAST(week(arr_date) AS INTEGER) AS arr_week,
           CAST(month(arr_date) AS INTEGER) AS arr_month, CAST(year(arr_date) AS INTEGER) AS arr_year,
           CAST(dayofweek(arr_date) + 1 AS INTEGER) AS arr_weekday,
           CAST(row_number() OVER (ORDER BY arrdate NULLS FIRST) AS BIGINT) AS id
    FROM (SELECT arrdate, CASE WHEN arrdate IS NULL OR isnan(arrdate) OR arrdate = 0 THEN NULL ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arr_date FROM (SELECT DISTINCT arrdate FROM cleaned))),
demo AS (
    SELECT "city", "state", "median_age", "male_population", "female_population", "total_population", "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count"
    FROM (SELECT *, row_number() OVER (PARTITION BY city, race, state_code ORDER BY "state" DESC NULLS LAST, "median_age" DESC NULLS LAST, "male_population" DESC NULLS LAST, "female_population" DESC NULLS LAST, "total_population" DESC NULLS LAST, "number_of_veterans" DESC NULLS LAST, "foreign_born" DESC NULLS LAST, "average_household_size" DESC NULLS LAST, "count" DESC NULLS LAST) AS rn
          FROM city_demographics) WHERE rn = 1 AND NOT "city" IS NULL AND NOT "state" IS NULL AND NOT ("median_age" IS NULL OR isnan("median_age")) AND NOT "male_population" IS NULL AND NOT "female_population" IS NULL AND NOT "total_population" IS NULL AND NOT "number_of_veterans" IS NULL AND NOT "foreign_born" IS NULL AND NOT ("average_household_size" IS NULL OR isnan("average_household_size")) AND NOT "state_code" IS NULL AND NOT "race" IS NULL AND NOT "count" IS NULL),
demo_dim AS (
    SELECT city, state AS state_name, median_age, male_population, female_population, total_population,
           number_of_veterans, foreign_born, average_household_size, state_code, race, count,
           CAST(row_number() OVER (ORDER BY city NULLS FIRST, state_code NULLS FIRST, race NULLS FIRST) AS BIGINT) AS id
    FROM demo),
c AS (
    SELECT 'fact_id_null' AS "check", 0 AS expected, (SELECT count(*) FROM fact WHERE id IS NULL) AS actual, 'eq' AS rule
    UNION ALL SELECT 'port_code_null', 0, (SELECT count(*) FROM (SELECT DISTINCT port_code, city, state FROM port_codes) WHERE port_code IS NULL), 'eq'
    UNION ALL SELECT 'arr_date_null', 0, (SELECT count(*) FROM date_dim WHERE arr_date IS NULL), 'eq'
    UNION ALL SELECT 'visa_type_null', 0, (SELECT count(*) FROM visa WHERE visa_type IS NULL), 'eq'
    UNION ALL SELECT 'state_code_null', 0, (SELECT count(*) FROM demo_dim WHERE state_code IS NULL), 'eq'
    UNION ALL SELECT 'arr_date_cardinality', (SELECT count(*) FROM (SELECT DISTINCT * FROM date_dim)),
                     (SELECT count(*) FROM (SELECT DISTINCT arr_date FROM fact)), 'eq'
    UNION ALL SELECT 'visa_type_cardinality', (SELECT count(*) FROM (SELECT DISTINCT * FROM visa)),
                     (SELECT count(*) FROM (SELECT DISTINCT visa_type_id FROM fact)), 'eq'
    UNION ALL SELECT 'state_coverage', (SELECT count(*) FROM (SELECT DISTINCT * FROM demo_dim)),
                     (SELECT count(*) FROM (SELECT DISTINCT state FROM fact)), 'le')
SELECT "check", CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       CASE WHEN rule = 'eq' THEN actual = expected ELSE actual <= expected END AS passed FROM c
