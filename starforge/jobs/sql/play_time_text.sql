-- Play instants as epoch-second and UTC date-time text.
SELECT ts, CAST(ts // 1000 AS VARCHAR) AS epoch_seconds,
       strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S')
       || CASE WHEN ts % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(ts % 1000 AS VARCHAR), 3, '0') || '000' END AS datetime_text
FROM (SELECT DISTINCT ts FROM play_log WHERE page = 'NextSong')
