-- Distinct user tuples among plays.
SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong'
