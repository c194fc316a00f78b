-- The events that the supervisor's steps add to the episodic log.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM chat_requests), steps AS (SELECT *, unnest(steps) AS step,
    generate_subscripts(steps, 1) AS k FROM requests), events AS (
    SELECT request_id, 2 * k - 1 AS event_no, session_id, ts, 'user' AS role, message FROM steps
    UNION ALL SELECT request_id, 2 * k, session_id, ts, 'metaagent',
        CASE step.route WHEN 'FINISH' THEN step.answer WHEN 'QUESTION' THEN step.question ELSE step.task END FROM steps
)
SELECT request_id, event_no::INT AS event_no,
    (SELECT coalesce(max(episode_id), 0) FROM episodes) + row_number() OVER (ORDER BY ts, request_id, event_no)
    AS episode_id,
    session_id, ts, role, message
FROM events WHERE session_id <> ''
