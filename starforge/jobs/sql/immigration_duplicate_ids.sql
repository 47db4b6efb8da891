-- Record ids in more than one raw row, with distinct versions.
SELECT cicid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype", count(*) AS n FROM immigration_records WHERE cicid IS NOT NULL AND NOT isnan(cicid) GROUP BY ALL)
GROUP BY cicid HAVING sum(n) > 1
