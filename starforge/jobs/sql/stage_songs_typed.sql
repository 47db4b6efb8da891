-- Song records typed.
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS artist_latitude,
       CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS artist_longitude, artist_location, artist_name, song_id, title,
       CAST(duration AS DOUBLE) AS duration, CAST(year AS INTEGER) AS year
FROM song_files
