-- Distinct values per raw arrival column, NULL and NaN counted.
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, CAST(distinct_values AS BIGINT) AS distinct_values FROM (
SELECT 1 AS ordinal, 'cicid' AS column_name, count(DISTINCT "cicid") + max(CASE WHEN "cicid" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 2 AS ordinal, 'i94yr' AS column_name, count(DISTINCT "i94yr") + max(CASE WHEN "i94yr" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 3 AS ordinal, 'i94mon' AS column_name, count(DISTINCT "i94mon") + max(CASE WHEN "i94mon" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 4 AS ordinal, 'i94cit' AS column_name, count(DISTINCT "i94cit") + max(CASE WHEN "i94cit" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 5 AS ordinal, 'i94res' AS column_name, count(DISTINCT "i94res") + max(CASE WHEN "i94res" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 6 AS ordinal, 'i94port' AS column_name, count(DISTINCT "i94port") + max(CASE WHEN "i94port" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 7 AS ordinal, 'arrdate' AS column_name, count(DISTINCT "arrdate") + max(CASE WHEN "arrdate" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 8 AS ordinal, 'i94mode' AS column_name, count(DISTINCT "i94mode") + max(CASE WHEN "i94mode" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 9 AS ordinal, 'i94addr' AS column_name, count(DISTINCT "i94addr") + max(CASE WHEN "i94addr" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 10 AS ordinal, 'depdate' AS column_name, count(DISTINCT "depdate") + max(CASE WHEN "depdate" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 11 AS ordinal, 'i94bir' AS column_name, count(DISTINCT "i94bir") + max(CASE WHEN "i94bir" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 12 AS ordinal, 'i94visa' AS column_name, count(DISTINCT "i94visa") + max(CASE WHEN "i94visa" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 13 AS ordinal, 'count' AS column_name, count(DISTINCT "count") + max(CASE WHEN "count" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 14 AS ordinal, 'dtadfile' AS column_name, count(DISTINCT "dtadfile") + max(CASE WHEN "dtadfile" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 15 AS ordinal, 'visapost' AS column_name, count(DISTINCT "visapost") + max(CASE WHEN "visapost" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 16 AS ordinal, 'occup' AS column_name, count(DISTINCT "occup") + max(CASE WHEN "occup" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 17 AS ordinal, 'entdepa' AS column_name, count(DISTINCT "entdepa") + max(CASE WHEN "entdepa" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 18 AS ordinal, 'entdepd' AS column_name, count(DISTINCT "entdepd") + max(CASE WHEN "entdepd" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 19 AS ordinal, 'entdepu' AS column_name, count(DISTINCT "entdepu") + max(CASE WHEN "entdepu" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 20 AS ordinal, 'matflag' AS column_name, count(DISTINCT "matflag") + max(CASE WHEN "matflag" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 21 AS ordinal, 'biryear' AS column_name, count(DISTINCT "biryear") + max(CASE WHEN "biryear" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 22 AS ordinal, 'dtaddto' AS column_name, count(DISTINCT "dtaddto") + max(CASE WHEN "dtaddto" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 23 AS ordinal, 'gender' AS column_name, count(DISTINCT "gender") + max(CASE WHEN "gender" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 24 AS ordinal, 'insnum' AS column_name, count(DISTINCT "insnum") + max(CASE WHEN "insnum" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 25 AS ordinal, 'airline' AS column_name, count(DISTINCT "airline") + max(CASE WHEN "airline" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 26 AS ordinal, 'admnum' AS column_name, count(DISTINCT "admnum") + max(CASE WHEN "admnum" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 27 AS ordinal, 'fltno' AS column_name, count(DISTINCT "fltno") + max(CASE WHEN "fltno" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records
UNION ALL
SELECT 28 AS ordinal, 'visatype' AS column_name, count(DISTINCT "visatype") + max(CASE WHEN "visatype" IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM immigration_records)
