-- Row-variant songplays that matched a song or an artist.
WITH songs_first AS (
    SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS DOUBLE) AS duration
    FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn
          FROM song_files WHERE song_id IS NOT NULL) WHERE rn = 1),
artists_first AS (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS latitude, CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS longitude
    FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn
          FROM song_files WHERE artist_id IS NOT NULL) WHERE rn = 1),
lookup AS (
    SELECT m.title, m.duration, m.name, m.song_id, s.artist_id
    FROM (SELECT s.title, s.duration, a.name, min(s.song_id) AS song_id
          FROM songs_first s JOIN artists_first a ON s.artist_id = a.artist_id
          GROUP BY s.title, s.duration, a.name) m
    JOIN songs_first s ON m.song_id = s.song_id),
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession) AS BIGINT) AS songplay_id,
           make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level,
           l.song_id, l.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
    FROM play_log p LEFT JOIN lookup l
      ON p.song = l.title AND p.length = l.duration AND p.artist = l.name
    WHERE p.page = 'NextSong')
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM fact WHERE song_id IS NOT NULL OR artist_id IS NOT NULL
