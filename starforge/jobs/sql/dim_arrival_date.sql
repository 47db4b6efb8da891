-- Arrival day numbers with dates and calendar parts.
WITH cleaned AS (
    SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "entdepa", "entdepd", "matflag", "biryear", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype"
    FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY "i94yr" DESC NULLS LAST, "i94mon" DESC NULLS LAST, "i94cit" DESC NULLS LAST, "i94res" DESC NULLS LAST, "i94port" DESC NULLS LAST, "arrdate" DESC NULLS LAST, "i94mode" DESC NULLS LAST, "i94addr" DESC NULLS LAST, "depdate" DESC NULLS LAST, "i94bir" DESC NULLS LAST, "i94visa" DESC NULLS LAST, "count" DESC NULLS LAST, "dtadfile" DESC NULLS LAST, "visapost" DESC NULLS LAST, "entdepa" DESC NULLS LAST, "entdepd" DESC NULLS LAST, "matflag" DESC NULLS LAST, "biryear" DESC NULLS LAST, "dtaddto" DESC NULLS LAST, "gender" DESC NULLS LAST, "airline" DESC NULLS LAST, "admnum" DESC NULLS LAST, "fltno" DESC NULLS LAST, "visatype" DESC NULLS LAST) AS rn
          FROM immigration_records WHERE cicid IS NOT NULL AND NOT isnan(cicid)) WHERE rn = 1),
date_dim AS (
    SELECT arrdate, arr_date, CAST(day(arr_date) AS INTEGER) AS arr_day, CAST(week(arr_date) AS INTEGER) AS arr_week,
           CAST(month(arr_date) AS INTEGER) AS arr_month, CAST(year(arr_date) AS INTEGER) AS arr_year,
           CAST(dayofweek(arr_date) + 1 AS INTEGER) AS arr_weekday,
           CAST(row_number() OVER (ORDER BY arrdate NULLS FIRST) AS BIGINT) AS id
    FROM (SELECT arrdate, CASE WHEN arrdate IS NULL OR isnan(arrdate) OR arrdate = 0 THEN NULL ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arr_date FROM (SELECT DISTINCT arrdate FROM cleaned)))
SELECT * FROM date_dim
