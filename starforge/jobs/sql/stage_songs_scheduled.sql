-- Song records with whole-number duration and coordinates.
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id,
       TRY_CAST(round(CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END) AS DECIMAL(18,0)) AS artist_latitude,
       TRY_CAST(round(CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END) AS DECIMAL(18,0)) AS artist_longitude, artist_location, artist_name,
       song_id, title, TRY_CAST(round(duration) AS DECIMAL(18,0)) AS duration, CAST(year AS INTEGER) AS year
FROM song_files
