-- Raw demographics columns over 0.1% missing.
SELECT column_name, percent_missing FROM (
SELECT 'city' AS column_name, 100.0 * count(*) FILTER (WHERE "city" IS NULL) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'state' AS column_name, 100.0 * count(*) FILTER (WHERE "state" IS NULL) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'median_age' AS column_name, 100.0 * count(*) FILTER (WHERE ("median_age" IS NULL OR isnan("median_age"))) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'male_population' AS column_name, 100.0 * count(*) FILTER (WHERE "male_population" IS NULL) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'female_population' AS column_name, 100.0 * count(*) FILTER (WHERE "female_population" IS NULL) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'total_population' AS column_name, 100.0 * count(*) FILTER (WHERE "total_population" IS NULL) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'number_of_veterans' AS column_name, 100.0 * count(*) FILTER (WHERE "number_of_veterans" IS NULL) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'foreign_born' AS column_name, 100.0 * count(*) FILTER (WHERE "foreign_born" IS NULL) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'average_household_size' AS column_name, 100.0 * count(*) FILTER (WHERE ("average_household_size" IS NULL OR isnan("average_household_size"))) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'state_code' AS column_name, 100.0 * count(*) FILTER (WHERE "state_code" IS NULL) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'race' AS column_name, 100.0 * count(*) FILTER (WHERE "race" IS NULL) / count(*) AS percent_missing FROM city_demographics
UNION ALL
SELECT 'count' AS column_name, 100.0 * count(*) FILTER (WHERE "count" IS NULL) / count(*) AS percent_missing FROM city_demographics)
WHERE percent_missing > 0.1
ORDER BY percent_missing DESC, column_name
