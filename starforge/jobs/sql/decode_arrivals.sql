-- Arrival codes labelled from the code tables.
WITH cleaned AS (
    SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "entdepa", "entdepd", "matflag", "biryear", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype"
    FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY "i94yr" DESC NULLS LAST, "i94mon" DESC NULLS LAST, "i94cit" DESC NULLS LAST, "i94res" DESC NULLS LAST, "i94port" DESC NULLS LAST, "arrdate" DESC NULLS LAST, "i94mode" DESC NULLS LAST, "i94addr" DESC NULLS LAST, "depdate" DESC NULLS LAST, "i94bir" DESC NULLS LAST, "i94visa" DESC NULLS LAST, "count" DESC NULLS LAST, "dtadfile" DESC NULLS LAST, "visapost" DESC NULLS LAST, "entdepa" DESC NULLS LAST, "entdepd" DESC NULLS LAST, "matflag" DESC NULLS LAST, "biryear" DESC NULLS LAST, "dtaddto" DESC NULLS LAST, "gender" DESC NULLS LAST, "airline" DESC NULLS LAST, "admnum" DESC NULLS LAST, "fltno" DESC NULLS LAST, "visatype" DESC NULLS LAST) AS rn
          FROM immigration_records WHERE cicid IS NOT NULL AND NOT isnan(cicid)) WHERE rn = 1),
labels AS (SELECT code_set, code, min(regexp_replace(label, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS label FROM code_labels GROUP BY code_set, code)
SELECT c.cicid AS id, bc.label AS birth_country, rc.label AS residence_country, p.label AS port,
       m.label AS arrival_mode,
       CASE WHEN c.i94addr IS NULL THEN NULL ELSE coalesce(s.label, 'other') END AS state_name,
       v.label AS visa_category
FROM cleaned c
LEFT JOIN labels bc ON bc.code_set = 'country' AND bc.code = CASE WHEN c.i94cit IS NULL OR isnan(c.i94cit) THEN NULL ELSE CAST(CAST(trunc(c.i94cit) AS BIGINT) AS VARCHAR) END
LEFT JOIN labels rc ON rc.code_set = 'country' AND rc.code = CASE WHEN c.i94res IS NULL OR isnan(c.i94res) THEN NULL ELSE CAST(CAST(trunc(c.i94res) AS BIGINT) AS VARCHAR) END
LEFT JOIN labels p ON p.code_set = 'port' AND p.code = c.i94port
LEFT JOIN labels m ON m.code_set = 'mode' AND m.code = CASE WHEN c.i94mode IS NULL OR isnan(c.i94mode) THEN NULL ELSE CAST(CAST(trunc(c.i94mode) AS BIGINT) AS VARCHAR) END
LEFT JOIN labels s ON s.code_set = 'state' AND s.code = c.i94addr
LEFT JOIN labels v ON v.code_set = 'visa' AND v.code = CASE WHEN c.i94visa IS NULL OR isnan(c.i94visa) THEN NULL ELSE CAST(CAST(trunc(c.i94visa) AS BIGINT) AS VARCHAR) END
