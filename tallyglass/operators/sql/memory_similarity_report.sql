-- Each question's five nearest memories with both similarities, however far they are.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM chat_requests), distances AS (
    SELECT request_id, m.id AS memory_id, m.message, m.ts < r.ts AS is_earlier,
        r.embedding::DOUBLE[] AS a, m.embedding::DOUBLE[] AS b, list_distance(a, b) AS distance
    FROM requests r JOIN memories m USING (session_id) WHERE session_id <> '' AND r.embedding IS NOT NULL
), ranked AS (
    SELECT request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY distance NULLS LAST, memory_id)::INT AS place,
        memory_id, coalesce(1 - distance, 0) AS similarity,
        list_dot_product(a, b) / nullif(sqrt(list_dot_product(a, a) * list_dot_product(b, b)), 0) AS cosine,
        similarity >= 0.75 AS retrieved
    FROM distances QUALIFY place <= 5
)
SELECT *, (count(*) FILTER (retrieved) OVER (PARTITION BY request_id))::INT AS total_retrieved FROM ranked
