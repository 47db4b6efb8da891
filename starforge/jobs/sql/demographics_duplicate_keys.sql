-- (city, race, state_code) keys in more than one raw row.
SELECT city, race, state_code, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT "city", "state", "median_age", "male_population", "female_population", "total_population", "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count", count(*) AS n FROM city_demographics GROUP BY ALL)
GROUP BY city, race, state_code HAVING sum(n) > 1
