-- Cleaned demographics: one row per (city, race, state_code), then complete rows only.
WITH demo AS (
    SELECT "city", "state", "median_age", "male_population", "female_population", "total_population", "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count"
    FROM (SELECT *, row_number() OVER (PARTITION BY city, race, state_code ORDER BY "state" DESC NULLS LAST, "median_age" DESC NULLS LAST, "male_population" DESC NULLS LAST, "female_population" DESC NULLS LAST, "total_population" DESC NULLS LAST, "number_of_veterans" DESC NULLS LAST, "foreign_born" DESC NULLS LAST, "average_household_size" DESC NULLS LAST, "count" DESC NULLS LAST) AS rn
          FROM city_demographics) WHERE rn = 1 AND NOT "city" IS NULL AND NOT "state" IS NULL AND NOT ("median_age" IS NULL OR isnan("median_age")) AND NOT "male_population" IS NULL AND NOT "female_population" IS NULL AND NOT "total_population" IS NULL AND NOT "number_of_veterans" IS NULL AND NOT "foreign_born" IS NULL AND NOT ("average_household_size" IS NULL OR isnan("average_household_size")) AND NOT "state_code" IS NULL AND NOT "race" IS NULL AND NOT "count" IS NULL)
SELECT * FROM demo
