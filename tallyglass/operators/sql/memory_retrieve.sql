-- Each question's five nearest memories of its session, within a distance of 0.25.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM chat_requests), distances AS (
    SELECT request_id, m.id AS memory_id, m.message, m.ts < r.ts AS is_earlier,
        r.embedding::DOUBLE[] AS a, m.embedding::DOUBLE[] AS b, list_distance(a, b) AS distance
    FROM requests r JOIN memories m USING (session_id) WHERE session_id <> '' AND r.embedding IS NOT NULL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, memory_id)::INT AS place,
    memory_id, message, distance
FROM distances WHERE distance <= 0.25 QUALIFY place <= 5
