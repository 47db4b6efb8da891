-- Song ids whose records disagree on title, artist, year or duration.
SELECT song_id, CAST(sum(n) AS BIGINT) AS records, count(*) AS versions
FROM (SELECT song_id, title, artist_id, year, duration, count(*) AS n
      FROM song_files WHERE song_id IS NOT NULL GROUP BY ALL)
GROUP BY song_id HAVING count(*) > 1
