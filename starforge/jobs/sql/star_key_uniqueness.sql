-- Keys of the distinct-variant star dimensions that occur more than once.
WITH sched AS (
    SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
           make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level,
           s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent, p.log_file
    FROM play_log p LEFT JOIN song_files s
      ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
    WHERE p.page = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_files WHERE song_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS la, CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS lo
            FROM song_files WHERE artist_id IS NOT NULL),
users AS (SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS user_id, firstName, lastName, gender, level FROM play_log WHERE page = 'NextSong')
SELECT 'songs' AS table_name, song_id AS key_value, count(*) AS rows FROM songs GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'artists', artist_id, count(*) FROM artists GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), count(*) FROM users WHERE user_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM sched GROUP BY 2 HAVING count(*) > 1
