-- Serving table keyed by song and user.
WITH rows_ AS (
    SELECT *, TRY_CAST(trim(ts) AS BIGINT) AS o_ts, TRY_CAST(trim(sessionId) AS BIGINT) AS o_session,
           TRY_CAST(trim(itemInSession) AS INTEGER) AS o_item, TRY_CAST(trim(userId) AS INTEGER) AS o_user
    FROM event_csv WHERE artist <> '')
SELECT song, o_user AS user_id, firstName AS first_name, lastName AS last_name
FROM (SELECT *, row_number() OVER (PARTITION BY song, o_user ORDER BY o_ts DESC NULLS LAST, o_session DESC NULLS LAST, o_item DESC NULLS LAST) AS rn
      FROM rows_ WHERE o_user IS NOT NULL) WHERE rn = 1
