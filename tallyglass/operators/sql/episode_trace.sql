-- Each session's last five events as text, and its newest message.
WITH sessions AS (SELECT session_id FROM episodes UNION SELECT session_id FROM chat_requests), logs AS (
    SELECT session_id, count(*) AS events, last(role ORDER BY episode_id) AS last_role,
        last(message ORDER BY episode_id) AS last_message,
        list(role || ': ' || coalesce(message, 'None') ORDER BY episode_id DESC)[:5] AS lines
    FROM episodes GROUP BY session_id
)
SELECT session_id, coalesce(events, 0) AS events,
    if(lines IS NULL, 'None', array_to_string(list_reverse(lines), chr(10))) AS trace, last_role, last_message
FROM sessions LEFT JOIN logs USING (session_id) WHERE session_id <> ''
