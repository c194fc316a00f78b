-- The document that answers each question, or else the dataset to analyse.
WITH occurrences AS (
    SELECT doc_id, source, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word FROM documents
), weights AS MATERIALIZED (
    SELECT doc_id, source, word, count(*) / sum(count(*)) OVER (PARTITION BY doc_id)
        * ln((SELECT count(*) FROM documents) / count(*) OVER (PARTITION BY word)) AS weight
    FROM occurrences GROUP BY doc_id, source, word
), words0 AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word, NULL::INT AS added_as
    FROM benchmark
), answers AS (
    SELECT item_id, doc_id, source FROM (
        SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(sum(weight), 9) DESC,
            doc_id)::INT AS place,
            doc_id, sum(weight) AS score, source, count(*) AS words_held
        FROM words0 JOIN weights USING (word) GROUP BY item_id, doc_id, source HAVING sum(weight) > 0 QUALIFY place <= 5
    )
    JOIN (SELECT item_id, count(*) AS words_held FROM words0 GROUP BY item_id) USING (item_id, words_held)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY place) = 1
), datasets AS (
    SELECT item_id, source AS best FROM words0 JOIN weights USING (word) WHERE source IS NOT NULL
    GROUP BY item_id, source HAVING sum(weight) > 0
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY round(sum(weight), 9) DESC, source) = 1
)
SELECT item_id,
    CASE WHEN doc_id IS NOT NULL THEN 'document' WHEN best IS NOT NULL THEN 'analysis' ELSE 'none' END AS route,
    doc_id, if(doc_id IS NULL, best, source) AS dataset
FROM benchmark LEFT JOIN answers USING (item_id) LEFT JOIN datasets USING (item_id)
