-- Each authorization's state after all valid status changes.
WITH auths AS (SELECT DISTINCT * FROM card_auths), messages AS (
    SELECT *, if(json_valid(msg_value), msg_value, NULL)::JSON AS body FROM topic_records WHERE topic = 'auth-events'
), versions AS (
    SELECT auth_id, approval_status, auth_ts AS status_ts, 'table' AS origin FROM auths
    UNION ALL BY NAME
    SELECT TRY_CAST(body ->> 'auth_id' AS BIGINT) AS auth_id, body ->> 'approval_status' AS approval_status,
        try_strptime(body ->> 'event_ts', '%Y-%m-%dT%H:%M:%S') AS status_ts, 'topic' AS origin,
        log_ts, partition_id, log_offset
    FROM messages
    WHERE json_type(body, 'auth_id') IN ('BIGINT', 'UBIGINT') AND json_type(body, 'approval_status') = 'VARCHAR'
        AND regexp_full_match(body ->> 'event_ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
)
SELECT auth_id, approval_status, status_ts, origin FROM versions WHERE auth_id IS NOT NULL AND status_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY auth_id ORDER BY status_ts DESC, origin DESC, log_ts DESC, partition_id DESC, log_offset DESC) = 1
