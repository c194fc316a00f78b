-- Sliding one-hour windows: closed with their timely payments, corrected with all, or still open.
WITH auths AS (
    SELECT DISTINCT *, received_ts BETWEEN auth_ts AND auth_ts + INTERVAL 1 HOUR AS timely FROM card_auths
), placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, auth_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM auths
), counted AS (
    SELECT *, true AS timely_only FROM placed WHERE timely UNION ALL SELECT *, false FROM placed
), windows AS (
    SELECT window_start, processor_type, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS auths,
        count(*) FILTER (approval_status = 'approved') AS approved, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount,
        timely_only, bool_and(timely) AS all_timely
    FROM counted GROUP BY ALL
), judged AS (
    SELECT *, coalesce(window_end <= (
        SELECT max(window_end) FROM windows
        WHERE timely_only AND window_end <= (SELECT max(auth_ts) - INTERVAL 3601 SECOND FROM auths WHERE timely)
    ), false) AS is_over
    FROM windows
)
SELECT window_start, processor_type, window_end, auths, approved, amount,
    CASE WHEN timely_only THEN 'closed' WHEN is_over THEN 'correction' ELSE 'open' END AS kind
FROM judged WHERE CASE WHEN timely_only THEN is_over ELSE NOT (is_over AND all_timely) END
