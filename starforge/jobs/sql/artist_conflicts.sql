-- Artist ids whose records disagree on name, location or coordinates.
SELECT artist_id, CAST(sum(n) AS BIGINT) AS records, count(*) AS versions
FROM (SELECT artist_id, artist_name, artist_location, NULLIF(artist_latitude, 'NaN'::DOUBLE) AS la,
             NULLIF(artist_longitude, 'NaN'::DOUBLE) AS lo, count(*) AS n
      FROM song_files WHERE artist_id IS NOT NULL GROUP BY ALL)
GROUP BY artist_id HAVING count(*) > 1
