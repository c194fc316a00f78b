WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), suffixes AS (
    SELECT lang, unnest([words[start:start + 3] FOR start IN range(1, len(words) + 1)]) AS words FROM worded
), counts AS (
    SELECT lang, words[1:size] AS words, count(*) AS f
    FROM suffixes, range(1, 5) AS sizes(size)
    WHERE size <= len(words)
    GROUP BY ALL
    HAVING count(*) >= 30
), parts AS MATERIALIZED (
    SELECT lang, f AS longer, words[start:start + size - 1] AS words
    FROM counts, range(1, 4) AS starts(start), range(2, 4) AS sizes(size)
    WHERE size < len(counts.words)
), absorbed AS (
    SELECT lang, words FROM parts JOIN counts USING (lang, words) WHERE 100 * longer >= 80 * f
), cuts AS MATERIALIZED (
    SELECT lang, words, f AS a, k, words[1:k] AS head_words, words[k + 1:] AS rest_words
    FROM counts, range(1, 4) AS places(k)
    WHERE k < len(words)
), scored AS (
    SELECT cuts.lang, cuts.words, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           (2000000 * a::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = head_words
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = rest_words
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
ANTI JOIN absorbed USING (lang, words)
JOIN (SELECT lang, count(*) AS n FROM suffixes GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
