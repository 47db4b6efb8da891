-- Artists from each id's first record in file-path order.
WITH artists_first AS (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS latitude, CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS longitude
    FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn
          FROM song_files WHERE artist_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM artists_first
