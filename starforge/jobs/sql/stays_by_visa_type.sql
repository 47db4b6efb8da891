WITH arrivals AS (
  SELECT DISTINCT cicid, visatype, dtaddto,
         CASE WHEN NOT isnan(arrdate) AND arrdate <> 0
              THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrived,
         CASE WHEN NOT isnan(depdate) AND depdate <> 0
              THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departed
  FROM immigration_records WHERE cicid IS NOT NULL AND NOT isnan(cicid)
)
SELECT visatype AS visa_type, count(*) AS arrivals, count(departed - arrived) AS departed,
       avg(departed - arrived) AS mean_stay_days,
       count(*) FILTER (regexp_full_match(dtaddto, '[0-9]{8}')
                        AND departed > CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE)) AS overstays
FROM arrivals GROUP BY visatype
