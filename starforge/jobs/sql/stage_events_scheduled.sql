-- The log staged with lower-case names and whole-second lengths.
SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
       lastName AS lastname, TRY_CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       TRY_CAST(round(registration) AS DECIMAL(18,0)) AS registration, CAST(sessionId AS BIGINT) AS sessionid, song,
       CAST(status AS INTEGER) AS status, CAST(ts AS BIGINT) AS ts, userAgent AS useragent, TRY_CAST(trim(userId) AS INTEGER) AS userid
FROM play_log
