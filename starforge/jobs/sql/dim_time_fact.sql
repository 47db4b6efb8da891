-- One time row per scheduled-fact row, Sunday = 0.
WITH sched AS (
    SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
           make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level,
           s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent, p.log_file
    FROM play_log p LEFT JOIN song_files s
      ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
    WHERE p.page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM sched
