WITH weeks AS (
  SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS user_id,
         CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM play_log WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL
), cohorts AS (
  SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later,
       any_value(cohort_users) AS cohort_users, count(*) AS users
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week
