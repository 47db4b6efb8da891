-- Songs from each id's first record in file-path order.
WITH songs_first AS (
    SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS DOUBLE) AS duration
    FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn
          FROM song_files WHERE song_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM songs_first
