-- Lake songplays without their ids: every play paired with each catalog record of equal title.
SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(make_timestamp(p.ts * 1000)) AS INTEGER) AS year, CAST(month(make_timestamp(p.ts * 1000)) AS INTEGER) AS month
FROM play_log p JOIN song_files s ON p.song = s.title
WHERE p.page = 'NextSong'
