-- After the backfill the staged target equals the whole log again.
SELECT log_file, artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
       CAST(length AS DOUBLE) AS length, level, location, method, page,
       TRY_CAST(round(registration) AS DECIMAL(18,0)) AS registration, CAST(sessionId AS BIGINT) AS sessionId, song,
       CAST(status AS INTEGER) AS status, CAST(ts AS BIGINT) AS ts, userAgent, TRY_CAST(trim(userId) AS INTEGER) AS userId
FROM play_log
