WITH plays AS (
  SELECT DISTINCT sessionId, itemInSession, artist, song FROM play_log
  WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
), pairs AS (
  SELECT artist, song, lead(artist) OVER w AS next_artist, lead(song) OVER w AS next_song
  FROM plays WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession)
), counts AS (
  SELECT artist, song, next_artist, next_song, count(*) AS times
  FROM pairs WHERE next_artist IS NOT NULL GROUP BY ALL
)
SELECT artist, song, next_artist, next_song, times,
       CAST(sum(times) OVER (PARTITION BY artist, song) AS BIGINT) AS followed
FROM counts
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY times DESC, next_artist, next_song) = 1
