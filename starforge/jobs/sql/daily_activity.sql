-- Per UTC day of play: plays, distinct listeners and sessions, and paid plays.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, count(*) AS plays,
       count(DISTINCT TRY_CAST(trim(userId) AS INTEGER)) AS users, count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM play_log WHERE page = 'NextSong' GROUP BY 1
