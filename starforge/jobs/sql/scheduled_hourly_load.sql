-- The five NULL checks of a scheduled run.
WITH sched AS (
    SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
           make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level,
           s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent, p.log_file
    FROM play_log p LEFT JOIN song_files s
      ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
    WHERE p.page = 'NextSong'),
time_rows AS (SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM sched),
users AS (SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
          FROM play_log WHERE page = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_files WHERE song_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location, CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS la, CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS lo
            FROM song_files WHERE artist_id IS NOT NULL),
c AS (
    SELECT 'songplays.user_id' AS "check", count(*) FILTER (WHERE user_id IS NULL) AS actual FROM sched
    UNION ALL SELECT 'artists.name', count(*) FILTER (WHERE name IS NULL) FROM artists
    UNION ALL SELECT 'songs.title', count(*) FILTER (WHERE title IS NULL) FROM songs
    UNION ALL SELECT 'users.first_name', count(*) FILTER (WHERE first_name IS NULL) FROM users
    UNION ALL SELECT 'time.weekday', count(*) FILTER (WHERE weekday IS NULL) FROM time_rows)
SELECT "check", CAST(0 AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, actual = 0 AS passed FROM c
