-- What each question recalls, and whether it is saved, when all are replayed in turn.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM chat_requests), candidates AS (
    SELECT * REPLACE (coalesce(user_id, 'anonymous') AS user_id, regexp_replace(message,
        '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS message)
    FROM requests WHERE session_id <> '' AND message IS NOT NULL
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, request_id) AS turn,
        row_number() OVER (PARTITION BY session_id, user_id, message ORDER BY ts, request_id) = 1 AS saved
    FROM candidates
), recalls AS (
    SELECT request_id, list(memory_id ORDER BY distance, memory_id)[:5] AS recalled
    FROM (SELECT r.request_id, m.request_id AS memory_id,
            list_distance(r.embedding::DOUBLE[], m.embedding::DOUBLE[]) AS distance
        FROM turns r JOIN turns m USING (session_id) WHERE m.saved AND m.turn < r.turn)
    WHERE distance <= 0.25 GROUP BY request_id
)
SELECT request_id, session_id, coalesce(recalled, []) AS recalled, saved FROM turns LEFT JOIN recalls USING (request_id)
