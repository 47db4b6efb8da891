-- Fact state and port codes with no dimension row.
WITH cleaned AS (
    SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "entdepa", "entdepd", "matflag", "biryear", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype"
    FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY "i94yr" DESC NULLS LAST, "i94mon" DESC NULLS LAST, "i94cit" DESC NULLS LAST, "i94res" DESC NULLS LAST, "i94port" DESC NULLS LAST, "arrdate" DESC NULLS LAST, "i94mode" DESC NULLS LAST, "i94addr" DESC NULLS LAST, "depdate" DESC NULLS LAST, "i94bir" DESC NULLS LAST, "i94visa" DESC NULLS LAST, "count" DESC NULLS LAST, "dtadfile" DESC NULLS LAST, "visapost" DESC NULLS LAST, "entdepa" DESC NULLS LAST, "entdepd" DESC NULLS LAST, "matflag" DESC NULLS LAST, "biryear" DESC NULLS LAST, "dtaddto" DESC NULLS LAST, "gender" DESC NULLS LAST, "airline" DESC NULLS LAST, "admnum" DESC NULLS LAST, "fltno" DESC NULLS LAST, "visatype" DESC NULLS LAST) AS rn
          FROM immigration_records WHERE cicid IS NOT NULL AND NOT isnan(cicid)) WHERE rn = 1),
demo AS (
    SELECT "city", "state", "median_age", "male_population", "female_population", "total_population", "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count"
    FROM (SELECT *, row_number() OVER (PARTITION BY city, race, state_code ORDER BY "state" DESC NULLS LAST, "median_age" DESC NULLS LAST, "male_population" DESC NULLS LAST, "female_population" DESC NULLS LAST, "total_population" DESC NULLS LAST, "number_of_veterans" DESC NULLS LAST, "foreign_born" DESC NULLS LAST, "average_household_size" DESC NULLS LAST, "count" DESC NULLS LAST) AS rn
          FROM city_demographics) WHERE rn = 1 AND NOT "city" IS NULL AND NOT "state" IS NULL AND NOT ("median_age" IS NULL OR isnan("median_age")) AND NOT "male_population" IS NULL AND NOT "female_population" IS NULL AND NOT "total_population" IS NULL AND NOT "number_of_veterans" IS NULL AND NOT "foreign_born" IS NULL AND NOT ("average_household_size" IS NULL OR isnan("average_household_size")) AND NOT "state_code" IS NULL AND NOT "race" IS NULL AND NOT "count" IS NULL),
orph AS (
    SELECT 'state' AS fk, i94addr AS v FROM cleaned
    WHERE i94addr IS NOT NULL AND i94addr NOT IN (SELECT state_code FROM demo WHERE state_code IS NOT NULL)
    UNION ALL
    SELECT 'port_code', i94port FROM cleaned
    WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT port_code FROM port_codes WHERE port_code IS NOT NULL))
SELECT k.fk, CAST(count(o.v) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT o.v) AS BIGINT) AS orphan_values
FROM (VALUES ('state'), ('port_code')) k(fk) LEFT JOIN orph o ON o.fk = k.fk GROUP BY k.fk
