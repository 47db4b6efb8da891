-- Arrivals per port of entry with the port's label.
WITH cleaned AS (
    SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "entdepa", "entdepd", "matflag", "biryear", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype"
    FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY "i94yr" DESC NULLS LAST, "i94mon" DESC NULLS LAST, "i94cit" DESC NULLS LAST, "i94res" DESC NULLS LAST, "i94port" DESC NULLS LAST, "arrdate" DESC NULLS LAST, "i94mode" DESC NULLS LAST, "i94addr" DESC NULLS LAST, "depdate" DESC NULLS LAST, "i94bir" DESC NULLS LAST, "i94visa" DESC NULLS LAST, "count" DESC NULLS LAST, "dtadfile" DESC NULLS LAST, "visapost" DESC NULLS LAST, "entdepa" DESC NULLS LAST, "entdepd" DESC NULLS LAST, "matflag" DESC NULLS LAST, "biryear" DESC NULLS LAST, "dtaddto" DESC NULLS LAST, "gender" DESC NULLS LAST, "airline" DESC NULLS LAST, "admnum" DESC NULLS LAST, "fltno" DESC NULLS LAST, "visatype" DESC NULLS LAST) AS rn
          FROM immigration_records WHERE cicid IS NOT NULL AND NOT isnan(cicid)) WHERE rn = 1)
SELECT c.i94port AS port_code, l.label AS port, count(*) AS arrivals
FROM cleaned c
LEFT JOIN (SELECT code, min(regexp_replace(label, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS label
           FROM code_labels WHERE code_set = 'port' GROUP BY code) l ON l.code = c.i94port
WHERE c.i94port IS NOT NULL
GROUP BY c.i94port, l.label
