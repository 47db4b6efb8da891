-- Scheduled songplays of the lines in folder log_data/2018/11 only.
WITH sched AS (
    SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
           make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level,
           s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent, p.log_file
    FROM play_log p LEFT JOIN song_files s
      ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
    WHERE p.page = 'NextSong')
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM sched
WHERE (log_file LIKE 'log_data/2018/11/%' AND strpos(substr(log_file, 18), '/') = 0 AND length(log_file) > 17)
   OR (log_file LIKE 'log_data/2018/011/%' AND strpos(substr(log_file, 19), '/') = 0 AND length(log_file) > 18)
