-- Every stay counted on each of its days.
WITH stays AS (
  SELECT DISTINCT cicid, i94addr AS state, DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS arrived,
         DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) AS departed
  FROM immigration_records
  WHERE cicid IS NOT NULL AND NOT isnan(cicid) AND NOT isnan(arrdate) AND arrdate <> 0 AND NOT isnan(depdate) AND depdate <> 0
    AND floor(depdate) >= floor(arrdate)
), days AS (
  SELECT state, arrived, departed, CAST(unnest(generate_series(arrived, departed, INTERVAL 1 DAY)) AS DATE) AS day FROM stays
)
SELECT state, day, count(*) AS present, count(*) FILTER (day = arrived) AS arriving, count(*) FILTER (day = departed) AS leaving
FROM days GROUP BY state, day
