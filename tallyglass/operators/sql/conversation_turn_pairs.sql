-- Each user event with the agent event that directly follows it.
SELECT episode_id, session_id, ts, message AS user_message,
    if(lead(role) OVER log = 'metaagent', lead(episode_id) OVER log, NULL) AS response_id,
    if(lead(role) OVER log = 'metaagent', lead(message) OVER log, NULL) AS agent_response
FROM episodes WINDOW log AS (PARTITION BY session_id ORDER BY episode_id) QUALIFY role = 'user'
