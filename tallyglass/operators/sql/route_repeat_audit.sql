-- The runs of steps that were routed to one assistant.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM chat_requests), steps AS (SELECT *, unnest(steps) AS step,
    generate_subscripts(steps, 1) AS k FROM requests), islands AS (
    SELECT request_id, session_id, step.route, k,
        k - row_number() OVER (PARTITION BY request_id, step.route ORDER BY k) AS run
    FROM steps WHERE step.route IN ('retriever', 'coder', 'bigdata', 'visualizer')
)
SELECT request_id, min(k)::INT AS first_step, session_id, route, count(*)::INT AS run_length
FROM islands GROUP BY request_id, session_id, route, run HAVING count(*) > 1
