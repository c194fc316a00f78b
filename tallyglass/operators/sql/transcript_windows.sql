-- Recognised words in fixed five-second windows.
WITH segments AS (SELECT DISTINCT ON (rec_id, seq) * FROM transcript_segments), heard AS (
    SELECT rec_id, seq, duration_s, unnest(words, recursive := true), generate_subscripts(words, 1) AS position
    FROM segments
)
SELECT rec_id, start_s, start_s + 5 AS end_s,
    string_agg(word, ' ' ORDER BY t, seq, position) AS text, count(*)::INT AS word_count
FROM (SELECT *, (floor(t / 5) * 5)::BIGINT AS start_s FROM heard)
WHERE word <> '' AND start_s < floor(duration_s) GROUP BY 1, 2, 3
