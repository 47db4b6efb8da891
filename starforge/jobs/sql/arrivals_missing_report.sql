-- Raw arrival columns over 70% missing.
SELECT column_name, percent_missing FROM (
SELECT 'cicid' AS column_name, 100.0 * count(*) FILTER (WHERE ("cicid" IS NULL OR isnan("cicid"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'i94yr' AS column_name, 100.0 * count(*) FILTER (WHERE ("i94yr" IS NULL OR isnan("i94yr"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'i94mon' AS column_name, 100.0 * count(*) FILTER (WHERE ("i94mon" IS NULL OR isnan("i94mon"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'i94cit' AS column_name, 100.0 * count(*) FILTER (WHERE ("i94cit" IS NULL OR isnan("i94cit"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'i94res' AS column_name, 100.0 * count(*) FILTER (WHERE ("i94res" IS NULL OR isnan("i94res"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'i94port' AS column_name, 100.0 * count(*) FILTER (WHERE "i94port" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'arrdate' AS column_name, 100.0 * count(*) FILTER (WHERE ("arrdate" IS NULL OR isnan("arrdate"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'i94mode' AS column_name, 100.0 * count(*) FILTER (WHERE ("i94mode" IS NULL OR isnan("i94mode"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'i94addr' AS column_name, 100.0 * count(*) FILTER (WHERE "i94addr" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'depdate' AS column_name, 100.0 * count(*) FILTER (WHERE ("depdate" IS NULL OR isnan("depdate"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'i94bir' AS column_name, 100.0 * count(*) FILTER (WHERE ("i94bir" IS NULL OR isnan("i94bir"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'i94visa' AS column_name, 100.0 * count(*) FILTER (WHERE ("i94visa" IS NULL OR isnan("i94visa"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'count' AS column_name, 100.0 * count(*) FILTER (WHERE ("count" IS NULL OR isnan("count"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'dtadfile' AS column_name, 100.0 * count(*) FILTER (WHERE "dtadfile" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'visapost' AS column_name, 100.0 * count(*) FILTER (WHERE "visapost" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'occup' AS column_name, 100.0 * count(*) FILTER (WHERE "occup" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'entdepa' AS column_name, 100.0 * count(*) FILTER (WHERE "entdepa" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'entdepd' AS column_name, 100.0 * count(*) FILTER (WHERE "entdepd" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'entdepu' AS column_name, 100.0 * count(*) FILTER (WHERE "entdepu" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'matflag' AS column_name, 100.0 * count(*) FILTER (WHERE "matflag" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'biryear' AS column_name, 100.0 * count(*) FILTER (WHERE ("biryear" IS NULL OR isnan("biryear"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'dtaddto' AS column_name, 100.0 * count(*) FILTER (WHERE "dtaddto" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'gender' AS column_name, 100.0 * count(*) FILTER (WHERE "gender" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'insnum' AS column_name, 100.0 * count(*) FILTER (WHERE "insnum" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'airline' AS column_name, 100.0 * count(*) FILTER (WHERE "airline" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'admnum' AS column_name, 100.0 * count(*) FILTER (WHERE ("admnum" IS NULL OR isnan("admnum"))) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'fltno' AS column_name, 100.0 * count(*) FILTER (WHERE "fltno" IS NULL) / count(*) AS percent_missing FROM immigration_records
UNION ALL
SELECT 'visatype' AS column_name, 100.0 * count(*) FILTER (WHERE "visatype" IS NULL) / count(*) AS percent_missing FROM immigration_records)
WHERE percent_missing > 70
ORDER BY percent_missing DESC, column_name
