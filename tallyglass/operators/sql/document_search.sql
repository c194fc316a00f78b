-- Each question's five best documents by tf-idf.
WITH occurrences AS (
    SELECT doc_id, source, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word FROM documents
), weights AS MATERIALIZED (
    SELECT doc_id, source, word, count(*) / sum(count(*)) OVER (PARTITION BY doc_id)
        * ln((SELECT count(*) FROM documents) / count(*) OVER (PARTITION BY word)) AS weight
    FROM occurrences GROUP BY doc_id, source, word
), words0 AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word, NULL::INT AS added_as
    FROM benchmark
) SELECT item_id, place, doc_id, score FROM (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(sum(weight), 9) DESC, doc_id)::INT AS place,
        doc_id, sum(weight) AS score, source, count(*) AS words_held
    FROM words0 JOIN weights USING (word) GROUP BY item_id, doc_id, source HAVING sum(weight) > 0 QUALIFY place <= 5
)
