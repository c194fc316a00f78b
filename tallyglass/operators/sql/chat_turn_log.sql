-- Each valid question with the assistant's final response.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM chat_requests)
SELECT request_id, session_id, ts, message AS user_message,
    replace(CASE step.route WHEN 'FINISH' THEN step.answer WHEN 'QUESTION' THEN step.question ELSE step.task END,
        '[ENCODED_PLOT_HERE]', coalesce(image_str, '')) AS agent_response
FROM (SELECT *, steps[-1] AS step FROM requests) WHERE session_id <> ''
