-- Warehouse songplays without their ids: every event naming an artist, paired with each catalog record of equal title and artist name.
SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(trim(p.userId) AS INTEGER) AS user_id,
       p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM play_log p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name
WHERE p.artist IS NOT NULL AND p.artist <> 'None'
