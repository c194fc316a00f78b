-- The sessions of each browser token, as one load of all requests gives them.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM chat_requests)
SELECT session_id, min(ts) AS started, max(ts) AS last_activity, count(*) AS requests
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY ts) AS session
    FROM (SELECT *,
        ts > lag(ts) OVER (PARTITION BY session_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens FROM (FROM requests WHERE
        session_id <> ''))
)
GROUP BY session_id, session
