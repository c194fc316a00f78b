-- Each caption between its neighbours.
SELECT rec_id, row_number() OVER cues AS cue_no,
    concat('Previous: ' || lag(text) OVER cues || chr(10), 'Current: ' || text || chr(10),
            'Next: ' || lead(text) OVER cues || chr(10)) AS context
FROM (
    WITH segments AS (SELECT DISTINCT ON (rec_id, seq) * FROM transcript_segments), measured AS (
        SELECT *, regexp_extract_all(text, '[^\t-\r\x85\p{Z}]+') AS tokens, (len(tokens) + 4) // 5 AS n,
            len(tokens) > 7 AND end_s - start_s > 3 AS is_long, (end_s - start_s) / n AS d
        FROM segments WHERE text <> ''
    )
    SELECT rec_id, seq, 0 AS chunk_no, start_s, end_s, text FROM measured WHERE NOT is_long
    UNION ALL
    SELECT rec_id, seq, i::INT, start_s + i * d, start_s + (i + 1) * d, array_to_string(tokens[i * 5 + 1:i * 5 + 5],
        ' ')
    FROM (SELECT *, unnest(range(n)) AS i FROM measured WHERE is_long)
) WINDOW cues AS (PARTITION BY rec_id ORDER BY seq, chunk_no)
