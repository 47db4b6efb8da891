-- What user 10 played in session 182.
SELECT item_in_session, artist, song, first_name, last_name FROM (WITH rows_ AS (
    SELECT *, TRY_CAST(trim(ts) AS BIGINT) AS o_ts, TRY_CAST(trim(sessionId) AS BIGINT) AS o_session,
           TRY_CAST(trim(itemInSession) AS INTEGER) AS o_item, TRY_CAST(trim(userId) AS INTEGER) AS o_user
    FROM event_csv WHERE artist <> '')
SELECT o_user AS user_id, o_session AS session_id, o_item AS item_in_session, artist, song,
       firstName AS first_name, lastName AS last_name
FROM (SELECT *, row_number() OVER (PARTITION BY o_user, o_session, o_item ORDER BY o_ts DESC NULLS LAST, o_session DESC NULLS LAST, o_item DESC NULLS LAST) AS rn
      FROM rows_ WHERE o_user IS NOT NULL AND o_session IS NOT NULL AND o_item IS NOT NULL) WHERE rn = 1)
WHERE user_id = 10 AND session_id = 182 ORDER BY item_in_session
