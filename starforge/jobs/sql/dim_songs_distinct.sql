-- Distinct song tuples.
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS DOUBLE) AS duration
FROM song_files WHERE song_id IS NOT NULL
