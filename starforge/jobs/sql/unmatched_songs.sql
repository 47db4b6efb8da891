WITH songs AS (
  SELECT * FROM song_files QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path) = 1
), artists AS (
  SELECT artist_id, artist_name FROM song_files
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path) = 1
), catalog AS (
  SELECT s.title, s.duration, a.artist_name AS name FROM songs s JOIN artists a USING (artist_id)
), unmatched AS (
  SELECT artist, song, count(*) AS plays FROM play_log p
  WHERE page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM catalog c WHERE c.title = p.song AND c.name = p.artist AND c.duration = p.length)
  GROUP BY artist, song
)
SELECT artist, song, plays, CASE
  WHEN EXISTS (SELECT 1 FROM catalog c WHERE c.title = u.song AND c.name = u.artist) THEN 'length'
  WHEN EXISTS (SELECT 1 FROM catalog c WHERE lower(trim(c.title)) = lower(trim(u.song))
               AND lower(trim(c.name)) = lower(trim(u.artist))) THEN 'spelling'
  ELSE 'missing' END AS reason
FROM unmatched u
