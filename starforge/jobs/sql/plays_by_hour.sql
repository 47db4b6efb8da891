-- Plays and distinct listeners per UTC hour.
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT TRY_CAST(trim(userId) AS INTEGER)) AS users
FROM play_log WHERE page = 'NextSong' GROUP BY 1
