-- The SRT text of each recording.
WITH cues AS (
    SELECT rec_id, text, row_number() OVER (PARTITION BY rec_id ORDER BY seq, chunk_no) AS cue_no,
        list_transform([start_s, end_s], lambda t: printf(
                '%02d:%02d:%02d,%03d', floor(t)::BIGINT // 3600, floor(t)::BIGINT // 60 % 60, floor(t)::BIGINT % 60,
                floor((t - floor(t)) * 1000)::INT)) AS times
    FROM (
        WITH segments AS (SELECT DISTINCT ON (rec_id, seq) * FROM transcript_segments), measured AS (
            SELECT *, regexp_extract_all(text, '[^\t-\r\x85\p{Z}]+') AS tokens, (len(tokens) + 4) // 5 AS n,
                len(tokens) > 7 AND end_s - start_s > 3 AS is_long, (end_s - start_s) / n AS d
            FROM segments WHERE text <> ''
        )
        SELECT rec_id, seq, 0 AS chunk_no, start_s, end_s, text FROM measured WHERE NOT is_long
        UNION ALL
        SELECT rec_id, seq, i::INT, start_s + i * d, start_s + (i + 1) * d,
            array_to_string(tokens[i * 5 + 1:i * 5 + 5], ' ')
        FROM (SELECT *, unnest(range(n)) AS i FROM measured WHERE is_long)
    )
)
SELECT rec_id, count(*) AS cues,
    string_agg(concat_ws(chr(10), cue_no, times[1] || ' --> ' || times[2], text, '', ''), '' ORDER BY cue_no) AS srt
FROM cues GROUP BY rec_id
