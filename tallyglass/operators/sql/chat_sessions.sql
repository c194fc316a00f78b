-- Each request's session and turn number per user.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM chat_requests), paused AS (
    SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts, request_id)) / 1e6
        AS idle_seconds
    FROM requests WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (idle_seconds > 1800) OVER (PARTITION BY user_id ORDER BY ts, request_id)
        AS session_no
    FROM paused
)
SELECT request_id, user_id, session_no,
    row_number() OVER (PARTITION BY user_id, session_no ORDER BY ts, request_id) AS turn_no, idle_seconds
FROM numbered
