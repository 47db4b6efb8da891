-- Scheduled-fact ids with no parent in their distinct-variant dimension.
WITH sched AS (
    SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
           make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level,
           s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent, p.log_file
    FROM play_log p LEFT JOIN song_files s
      ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
    WHERE p.page = 'NextSong'),
orph AS (
    SELECT 'song_id' AS fk, song_id AS v FROM sched WHERE song_id IS NOT NULL
       AND song_id NOT IN (SELECT song_id FROM song_files WHERE song_id IS NOT NULL)
    UNION ALL SELECT 'artist_id', artist_id FROM sched WHERE artist_id IS NOT NULL
       AND artist_id NOT IN (SELECT artist_id FROM song_files WHERE artist_id IS NOT NULL)
    UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR) FROM sched WHERE user_id IS NOT NULL
       AND user_id NOT IN (SELECT TRY_CAST(trim(userId) AS INTEGER) FROM play_log WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL))
SELECT k.fk, CAST(count(o.v) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT o.v) AS BIGINT) AS orphan_values
FROM (VALUES ('song_id'), ('artist_id'), ('user_id')) k(fk) LEFT JOIN orph o ON o.fk = k.fk GROUP BY k.fk
