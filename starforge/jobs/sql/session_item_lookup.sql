-- What was played at session 338, item 4.
SELECT artist, song, length FROM (WITH rows_ AS (
    SELECT *, TRY_CAST(trim(ts) AS BIGINT) AS o_ts, TRY_CAST(trim(sessionId) AS BIGINT) AS o_session,
           TRY_CAST(trim(itemInSession) AS INTEGER) AS o_item, TRY_CAST(trim(userId) AS INTEGER) AS o_user
    FROM event_csv WHERE artist <> '')
SELECT o_session AS session_id, o_item AS item_in_session, artist, TRY_CAST(trim(length) AS FLOAT) AS length, song
FROM (SELECT *, row_number() OVER (PARTITION BY o_session, o_item ORDER BY o_ts DESC NULLS LAST, o_session DESC NULLS LAST, o_item DESC NULLS LAST) AS rn
      FROM rows_ WHERE o_session IS NOT NULL AND o_item IS NOT NULL) WHERE rn = 1) WHERE session_id = 338 AND item_in_session = 4
