-- The arrivals load returns the fact it wrote.
WITH cleaned AS (
    SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "entdepa", "entdepd", "matflag", "biryear", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype"
    FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY "i94yr" DESC NULLS LAST, "i94mon" DESC NULLS LAST, "i94cit" DESC NULLS LAST, "i94res" DESC NULLS LAST, "i94port" DESC NULLS LAST, "arrdate" DESC NULLS LAST, "i94mode" DESC NULLS LAST, "i94addr" DESC NULLS LAST, "depdate" DESC NULLS LAST, "i94bir" DESC NULLS LAST, "i94visa" DESC NULLS LAST, "count" DESC NULLS LAST, "dtadfile" DESC NULLS LAST, "visapost" DESC NULLS LAST, "entdepa" DESC NULLS LAST, "entdepd" DESC NULLS LAST, "matflag" DESC NULLS LAST, "biryear" DESC NULLS LAST, "dtaddto" DESC NULLS LAST, "gender" DESC NULLS LAST, "airline" DESC NULLS LAST, "admnum" DESC NULLS LAST, "fltno" DESC NULLS LAST, "visatype" DESC NULLS LAST) AS rn
          FROM immigration_records WHERE cicid IS NOT NULL AND NOT isnan(cicid)) WHERE rn = 1),
visa AS (
    SELECT visa_type, CAST(row_number() OVER (ORDER BY visa_type NULLS FIRST) - 1 AS BIGINT) AS visa_type_id
    FROM (SELECT DISTINCT visatype AS visa_type FROM cleaned)),
fact AS (
    SELECT c."cicid" AS "id", c."i94yr" AS "year", c."i94mon" AS "month", c."i94cit" AS "birth_country_code", c."i94res" AS "residence_code", c."i94port" AS "port_code", c."arrdate" AS "arrdate", c."i94mode" AS "arr_mode", c."i94addr" AS "state", c."depdate" AS "dep_date", c."i94bir" AS "age", c."i94visa" AS "visa_code", c."count" AS "count", c."dtadfile" AS "dtadfile", c."visapost" AS "visa_post", c."entdepa" AS "arr_flag", c."entdepd" AS "dep_flag", c."matflag" AS "match_flag", c."biryear" AS "birth_year", c."dtaddto" AS "stay_until", c."gender" AS "gender", c."airline" AS "airline", c."admnum" AS "adm_num", c."fltno" AS "flight_num", v.visa_type_id, CASE WHEN c.arrdate IS NULL OR isnan(c.arrdate) OR c.arrdate = 0 THEN NULL ELSE DATE '1960-01-01' + CAST(floor(c.arrdate) AS INTEGER) END AS arr_date
    FROM cleaned c LEFT JOIN visa v ON c.visatype = v.visa_type)
SELECT * FROM fact
