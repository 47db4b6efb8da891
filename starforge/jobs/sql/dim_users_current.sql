-- Users: first play's name and gender, last play's level.
WITH users_current AS (
    SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
    FROM (SELECT TRY_CAST(trim(userId) AS INTEGER) AS user_id, firstName, lastName, gender,
                 row_number() OVER (PARTITION BY TRY_CAST(trim(userId) AS INTEGER) ORDER BY ts, sessionId, itemInSession) AS rn
          FROM play_log WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL) f
    JOIN (SELECT TRY_CAST(trim(userId) AS INTEGER) AS user_id, level,
                 row_number() OVER (PARTITION BY TRY_CAST(trim(userId) AS INTEGER) ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
          FROM play_log WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL) l
      ON f.user_id = l.user_id AND f.rn = 1 AND l.rn = 1)
SELECT * FROM users_current
