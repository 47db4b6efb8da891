WITH items AS (
  SELECT TRY_CAST(trim(sessionId) AS BIGINT) AS session_id,
         TRY_CAST(trim(itemInSession) AS INTEGER) AS item_in_session, artist, song,
         TRY_CAST(trim(length) AS FLOAT) AS length
  FROM event_csv WHERE artist <> ''
), keyed AS (
  SELECT DISTINCT session_id, item_in_session, artist, song, length FROM items
  WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
), longest AS (
  SELECT session_id, max(item_in_session) AS item_in_session FROM keyed
  GROUP BY session_id ORDER BY count(DISTINCT item_in_session) DESC, session_id LIMIT 1
)
SELECT session_id, item_in_session, artist, song, length FROM keyed JOIN longest USING (session_id, item_in_session)
