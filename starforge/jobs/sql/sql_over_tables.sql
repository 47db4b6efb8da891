-- The default caller SQL over the named tables.
SELECT 'play_log' AS table_name, COUNT(*) AS row_count,
       COUNT(DISTINCT log_file) AS distinct_keys FROM play_log
UNION ALL
SELECT 'song_files', COUNT(*), COUNT(DISTINCT song_id) FROM song_files
UNION ALL
SELECT 'immigration_records', COUNT(*), COUNT(DISTINCT cicid) FROM immigration_records
