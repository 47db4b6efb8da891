-- Missing values per raw arrival column.
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, missing, rows FROM (
SELECT 1 AS ordinal, 'cicid' AS column_name, count(*) FILTER (WHERE ("cicid" IS NULL OR isnan("cicid"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 2 AS ordinal, 'i94yr' AS column_name, count(*) FILTER (WHERE ("i94yr" IS NULL OR isnan("i94yr"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 3 AS ordinal, 'i94mon' AS column_name, count(*) FILTER (WHERE ("i94mon" IS NULL OR isnan("i94mon"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 4 AS ordinal, 'i94cit' AS column_name, count(*) FILTER (WHERE ("i94cit" IS NULL OR isnan("i94cit"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 5 AS ordinal, 'i94res' AS column_name, count(*) FILTER (WHERE ("i94res" IS NULL OR isnan("i94res"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 6 AS ordinal, 'i94port' AS column_name, count(*) FILTER (WHERE "i94port" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 7 AS ordinal, 'arrdate' AS column_name, count(*) FILTER (WHERE ("arrdate" IS NULL OR isnan("arrdate"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 8 AS ordinal, 'i94mode' AS column_name, count(*) FILTER (WHERE ("i94mode" IS NULL OR isnan("i94mode"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 9 AS ordinal, 'i94addr' AS column_name, count(*) FILTER (WHERE "i94addr" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 10 AS ordinal, 'depdate' AS column_name, count(*) FILTER (WHERE ("depdate" IS NULL OR isnan("depdate"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 11 AS ordinal, 'i94bir' AS column_name, count(*) FILTER (WHERE ("i94bir" IS NULL OR isnan("i94bir"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 12 AS ordinal, 'i94visa' AS column_name, count(*) FILTER (WHERE ("i94visa" IS NULL OR isnan("i94visa"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 13 AS ordinal, 'count' AS column_name, count(*) FILTER (WHERE ("count" IS NULL OR isnan("count"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 14 AS ordinal, 'dtadfile' AS column_name, count(*) FILTER (WHERE "dtadfile" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 15 AS ordinal, 'visapost' AS column_name, count(*) FILTER (WHERE "visapost" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 16 AS ordinal, 'occup' AS column_name, count(*) FILTER (WHERE "occup" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 17 AS ordinal, 'entdepa' AS column_name, count(*) FILTER (WHERE "entdepa" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 18 AS ordinal, 'entdepd' AS column_name, count(*) FILTER (WHERE "entdepd" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 19 AS ordinal, 'entdepu' AS column_name, count(*) FILTER (WHERE "entdepu" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 20 AS ordinal, 'matflag' AS column_name, count(*) FILTER (WHERE "matflag" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 21 AS ordinal, 'biryear' AS column_name, count(*) FILTER (WHERE ("biryear" IS NULL OR isnan("biryear"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 22 AS ordinal, 'dtaddto' AS column_name, count(*) FILTER (WHERE "dtaddto" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 23 AS ordinal, 'gender' AS column_name, count(*) FILTER (WHERE "gender" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 24 AS ordinal, 'insnum' AS column_name, count(*) FILTER (WHERE "insnum" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 25 AS ordinal, 'airline' AS column_name, count(*) FILTER (WHERE "airline" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 26 AS ordinal, 'admnum' AS column_name, count(*) FILTER (WHERE ("admnum" IS NULL OR isnan("admnum"))) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 27 AS ordinal, 'fltno' AS column_name, count(*) FILTER (WHERE "fltno" IS NULL) AS missing, count(*) AS rows FROM immigration_records
UNION ALL
SELECT 28 AS ordinal, 'visatype' AS column_name, count(*) FILTER (WHERE "visatype" IS NULL) AS missing, count(*) AS rows FROM immigration_records)
