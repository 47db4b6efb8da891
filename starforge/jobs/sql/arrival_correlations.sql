-- Pearson correlation of arrivals per state with each measure.
WITH cleaned AS (
    SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "entdepa", "entdepd", "matflag", "biryear", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype"
    FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY "i94yr" DESC NULLS LAST, "i94mon" DESC NULLS LAST, "i94cit" DESC NULLS LAST, "i94res" DESC NULLS LAST, "i94port" DESC NULLS LAST, "arrdate" DESC NULLS LAST, "i94mode" DESC NULLS LAST, "i94addr" DESC NULLS LAST, "depdate" DESC NULLS LAST, "i94bir" DESC NULLS LAST, "i94visa" DESC NULLS LAST, "count" DESC NULLS LAST, "dtadfile" DESC NULLS LAST, "visapost" DESC NULLS LAST, "entdepa" DESC NULLS LAST, "entdepd" DESC NULLS LAST, "matflag" DESC NULLS LAST, "biryear" DESC NULLS LAST, "dtaddto" DESC NULLS LAST, "gender" DESC NULLS LAST, "airline" DESC NULLS LAST, "admnum" DESC NULLS LAST, "fltno" DESC NULLS LAST, "visatype" DESC NULLS LAST) AS rn
          FROM immigration_records WHERE cicid IS NOT NULL AND NOT isnan(cicid)) WHERE rn = 1),
demo AS (
    SELECT "city", "state", "median_age", "male_population", "female_population", "total_population", "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count"
    FROM (SELECT *, row_number() OVER (PARTITION BY city, race, state_code ORDER BY "state" DESC NULLS LAST, "median_age" DESC NULLS LAST, "male_population" DESC NULLS LAST, "female_population" DESC NULLS LAST, "total_population" DESC NULLS LAST, "number_of_veterans" DESC NULLS LAST, "foreign_born" DESC NULLS LAST, "average_household_size" DESC NULLS LAST, "count" DESC NULLS LAST) AS rn
          FROM city_demographics) WHERE rn = 1 AND NOT "city" IS NULL AND NOT "state" IS NULL AND NOT ("median_age" IS NULL OR isnan("median_age")) AND NOT "male_population" IS NULL AND NOT "female_population" IS NULL AND NOT "total_population" IS NULL AND NOT "number_of_veterans" IS NULL AND NOT "foreign_born" IS NULL AND NOT ("average_household_size" IS NULL OR isnan("average_household_size")) AND NOT "state_code" IS NULL AND NOT "race" IS NULL AND NOT "count" IS NULL),
demo_dim AS (
    SELECT city, state AS state_name, median_age, male_population, female_population, total_population,
           number_of_veterans, foreign_born, average_household_size, state_code, race, count,
           CAST(row_number() OVER (ORDER BY city NULLS FIRST, state_code NULLS FIRST, race NULLS FIRST) AS BIGINT) AS id
    FROM demo),
by_state AS (
    SELECT a.state, a.arrivals, CAST(coalesce(s.cities, 0) AS BIGINT) AS cities, s.total_population,
           s.foreign_born, s.average_household_size
    FROM (SELECT i94addr AS state, count(*) AS arrivals FROM cleaned WHERE i94addr IS NOT NULL GROUP BY 1) a
    LEFT JOIN (
        SELECT state_code, count(*) AS cities, CAST(sum(total_population) AS BIGINT) AS total_population,
               CAST(sum(foreign_born) AS BIGINT) AS foreign_born, avg(average_household_size) AS average_household_size
        FROM (SELECT DISTINCT ON (city, state_code) city, state_code, total_population, foreign_born, average_household_size
              FROM demo_dim ORDER BY city, state_code, total_population, foreign_born, average_household_size)
        GROUP BY state_code) s ON a.state = s.state_code)
SELECT 'total_population' AS measure, CAST(count(total_population) AS BIGINT) AS n_states,
       CASE WHEN count(total_population) >= 2 AND stddev_samp(CASE WHEN total_population IS NOT NULL THEN CAST(arrivals AS DOUBLE) END) > 0
                 AND stddev_samp(CAST(total_population AS DOUBLE)) > 0
            THEN covar_samp(CAST(arrivals AS DOUBLE), CAST(total_population AS DOUBLE))
                 / (stddev_samp(CASE WHEN total_population IS NOT NULL THEN CAST(arrivals AS DOUBLE) END) * stddev_samp(CAST(total_population AS DOUBLE)))
       END AS correlation
FROM by_state WHERE cities > 0
UNION ALL
SELECT 'foreign_born' AS measure, CAST(count(foreign_born) AS BIGINT) AS n_states,
       CASE WHEN count(foreign_born) >= 2 AND stddev_samp(CASE WHEN foreign_born IS NOT NULL THEN CAST(arrivals AS DOUBLE) END) > 0
                 AND stddev_samp(CAST(foreign_born AS DOUBLE)) > 0
            THEN covar_samp(CAST(arrivals AS DOUBLE), CAST(foreign_born AS DOUBLE))
                 / (stddev_samp(CASE WHEN foreign_born IS NOT NULL THEN CAST(arrivals AS DOUBLE) END) * stddev_samp(CAST(foreign_born AS DOUBLE)))
       END AS correlation
FROM by_state WHERE cities > 0
UNION ALL
SELECT 'average_household_size' AS measure, CAST(count(average_household_size) AS BIGINT) AS n_states,
       CASE WHEN count(average_household_size) >= 2 AND stddev_samp(CASE WHEN average_household_size IS NOT NULL THEN CAST(arrivals AS DOUBLE) END) > 0
                 AND stddev_samp(CAST(average_household_size AS DOUBLE)) > 0
            THEN covar_samp(CAST(arrivals AS DOUBLE), CAST(average_household_size AS DOUBLE))
                 / (stddev_samp(CASE WHEN average_household_size IS NOT NULL THEN CAST(arrivals AS DOUBLE) END) * stddev_samp(CAST(average_household_size AS DOUBLE)))
       END AS correlation
FROM by_state WHERE cities > 0
