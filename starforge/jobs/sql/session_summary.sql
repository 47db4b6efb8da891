-- Per (user, session) of plays: plays, distinct songs, first and last play instant.
SELECT TRY_CAST(trim(userId) AS INTEGER) AS user_id, sessionId AS session_id, count(*) AS plays,
       count(DISTINCT song) AS songs, make_timestamp(min(ts) * 1000) AS first_play,
       make_timestamp(max(ts) * 1000) AS last_play
FROM play_log WHERE page = 'NextSong' GROUP BY 1, 2
