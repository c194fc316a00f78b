-- Timely payments per processor type in sliding one-hour windows.
WITH auths AS (SELECT DISTINCT * FROM card_auths), placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, auth_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM auths WHERE received_ts <= auth_ts + INTERVAL 1 HOUR
)
SELECT window_start, processor_type, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS auths,
    count(*) FILTER (approval_status = 'approved') AS approved, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount
FROM placed GROUP BY ALL
