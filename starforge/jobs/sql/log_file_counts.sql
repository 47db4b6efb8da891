-- Per log file: lines, plays, late lines and time range.
SELECT log_file, count(*) AS lines, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE)
                        < CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE)) AS late_lines,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM play_log GROUP BY log_file
