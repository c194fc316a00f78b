-- The questions that are new to the memory store, with their ids.
SELECT request_id, (SELECT coalesce(max(id), 0) FROM memories) + row_number() OVER (ORDER BY request_id) AS id,
    session_id, user_id, message, embedding, ts
FROM (
    WITH requests AS (SELECT DISTINCT ON (request_id) * FROM chat_requests), candidates AS (
        SELECT * REPLACE (coalesce(user_id, 'anonymous') AS user_id, regexp_replace(message,
            '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS message)
        FROM requests WHERE session_id <> '' AND message IS NOT NULL
    )
    SELECT request_id, session_id, user_id, message, embedding, ts
    FROM candidates ANTI JOIN memories USING (session_id, user_id, message)
    QUALIFY row_number() OVER (PARTITION BY session_id, user_id, message ORDER BY ts, request_id) = 1
)
