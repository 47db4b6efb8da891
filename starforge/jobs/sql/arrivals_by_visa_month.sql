WITH dated AS (
  SELECT cicid, CASE WHEN NOT isnan(i94visa) THEN i94visa END AS visa_code,
         CASE WHEN NOT isnan(arrdate) AND arrdate <> 0
              THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arr_date
  FROM immigration_records WHERE cicid IS NOT NULL AND NOT isnan(cicid)
)
SELECT visa_code, any_value(trim(label)) AS visa_category, CAST(year(arr_date) AS INTEGER) AS arr_year,
       CAST(month(arr_date) AS INTEGER) AS arr_month, count(DISTINCT cicid) AS arrivals
FROM dated LEFT JOIN code_labels
  ON code_set = 'visa' AND code = CAST(CAST(visa_code AS BIGINT) AS VARCHAR)
GROUP BY visa_code, year(arr_date), month(arr_date)
