-- Each question's five best documents after it was twice refined with their words.
WITH occurrences AS (
    SELECT doc_id, source, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word FROM documents
), weights AS MATERIALIZED (
    SELECT doc_id, source, word, count(*) / sum(count(*)) OVER (PARTITION BY doc_id)
        * ln((SELECT count(*) FROM documents) / count(*) OVER (PARTITION BY word)) AS weight
    FROM occurrences GROUP BY doc_id, source, word
), words0 AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word, NULL::INT AS added_as
    FROM benchmark
), words1 AS MATERIALIZED (
    FROM words0 UNION ALL (
        SELECT item_id, word,
            0 + row_number() OVER (PARTITION BY item_id ORDER BY round(sum(weight), 9) DESC, word)
            AS added_as
        FROM (SELECT item_id, word, weight FROM (
            SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(sum(weight), 9) DESC,
                doc_id)::INT AS place,
                doc_id, sum(weight) AS score, source, count(*) AS words_held
            FROM words0 JOIN weights USING (word) GROUP BY item_id, doc_id,
                source HAVING sum(weight) > 0 QUALIFY place <= 5
        ) JOIN weights USING (doc_id))
        ANTI JOIN words0 USING (item_id, word)
        GROUP BY item_id, word HAVING sum(weight) > 0 QUALIFY added_as <= 0 + 3
    )
), words2 AS MATERIALIZED (
    FROM words1 UNION ALL (
        SELECT item_id, word,
            3 + row_number() OVER (PARTITION BY item_id ORDER BY round(sum(weight), 9) DESC, word)
            AS added_as
        FROM (SELECT item_id, word, weight FROM (
            SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(sum(weight), 9) DESC,
                doc_id)::INT AS place,
                doc_id, sum(weight) AS score, source, count(*) AS words_held
            FROM words1 JOIN weights USING (word) GROUP BY item_id, doc_id,
                source HAVING sum(weight) > 0 QUALIFY place <= 5
        ) JOIN weights USING (doc_id))
        ANTI JOIN words1 USING (item_id, word)
        GROUP BY item_id, word HAVING sum(weight) > 0 QUALIFY added_as <= 3 + 3
    )
)
SELECT item_id, place, doc_id, score, coalesce(added_words, []) AS added_words
FROM (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(sum(weight), 9) DESC, doc_id)::INT AS place,
        doc_id, sum(weight) AS score, source, count(*) AS words_held
    FROM words2 JOIN weights USING (word) GROUP BY item_id, doc_id, source HAVING sum(weight) > 0 QUALIFY place <= 5
)
LEFT JOIN (SELECT item_id, list(word ORDER BY added_as) AS added_words FROM words2 WHERE added_as > 0 GROUP BY item_id)
    USING (item_id)
