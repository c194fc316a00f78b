-- Every authorization linked with its distinct valid events.
WITH auths AS (SELECT DISTINCT auth_id, merchant_id, auth_ts FROM card_auths), messages AS (
    SELECT if(json_valid(msg_value), msg_value, NULL)::JSON AS body FROM topic_records WHERE topic = 'auth-events'
), valid AS (
    SELECT DISTINCT TRY_CAST(body ->> 'auth_id' AS BIGINT) AS auth_id, body ->> 'approval_status' AS status,
        try_strptime(body ->> 'event_ts', '%Y-%m-%dT%H:%M:%S') AS ts
    FROM messages
    WHERE json_type(body, 'auth_id') IN ('BIGINT', 'UBIGINT') AND json_type(body, 'approval_status') = 'VARCHAR'
        AND regexp_full_match(body ->> 'event_ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
), histories AS (
    SELECT auth_id, count(*) AS events, min(ts) FILTER (status = 'settled') AS settled_ts,
        min(ts) FILTER (status = 'reversed') AS reversed_ts, min(ts) FILTER (status = 'disputed') AS disputed_ts
    FROM valid WHERE auth_id IS NOT NULL AND ts IS NOT NULL GROUP BY auth_id
)
SELECT auth_id, CASE WHEN auth_ts IS NULL THEN 'events_only' WHEN events IS NULL THEN 'auth_only' ELSE 'matched' END AS link,
    merchant_id, auth_ts, coalesce(events, 0) AS events, settled_ts, reversed_ts, disputed_ts,
    (epoch_us(settled_ts) - epoch_us(auth_ts)) / 1e6 AS seconds_to_settle
FROM auths FULL JOIN histories USING (auth_id)
