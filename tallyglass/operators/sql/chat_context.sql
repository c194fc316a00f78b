-- The recalled memories and recent events in the prompt of each question.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM chat_requests), distances AS (
    SELECT request_id, m.id AS memory_id, m.message, m.ts < r.ts AS is_earlier,
        r.embedding::DOUBLE[] AS a, m.embedding::DOUBLE[] AS b, list_distance(a, b) AS distance
    FROM requests r JOIN memories m USING (session_id) WHERE session_id <> '' AND r.embedding IS NOT NULL
), blocks AS (
    SELECT request_id, array_to_string(list(message ORDER BY distance, memory_id)[:5], chr(10)) AS block
    FROM distances WHERE is_earlier AND distance <= 0.25 GROUP BY request_id
), traces AS (
    SELECT request_id, array_to_string(list_reverse(
            list(role || ': ' || coalesce(e.message, 'None') ORDER BY episode_id DESC)[:5]), chr(10)) AS trace
    FROM requests r JOIN episodes e USING (session_id) WHERE e.ts < r.ts GROUP BY request_id
)
SELECT request_id, coalesce(nullif(block, ''), 'None') AS semantic_block, coalesce(trace, 'None') AS episodic_trace,
    concat_ws(chr(10), '--- SEMANTIC MEMORY ---', replace(semantic_block, '{{episodic_trace}}', episodic_trace), '',
            '--- EPISODIC MEMORY ---', episodic_trace) AS context
FROM requests LEFT JOIN blocks USING (request_id) LEFT JOIN traces USING (request_id) WHERE session_id <> ''
