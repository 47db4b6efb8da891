WITH plays AS (
  SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS user_id, ts, sessionId, itemInSession, level
  FROM play_log WHERE page = 'NextSong' AND level IN ('free', 'paid')
), ordered AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS from_level
  FROM plays WHERE user_id IS NOT NULL
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS INTEGER) AS change_no,
       make_timestamp(ts * 1000) AS changed_at, from_level, level AS to_level, sessionId AS session_id
FROM ordered WHERE from_level <> level
