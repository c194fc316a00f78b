-- Twenty equal-width bins of each payment measure.
WITH numbers AS (
    SELECT name, x, min(x) OVER (PARTITION BY name) AS lo, max(x) OVER (PARTITION BY name) AS hi
    FROM (SELECT name, TRY_CAST(value AS DOUBLE) AS x FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM card_auths)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    ) WHERE name IN ('amount', 'risk_score', 'attempt_no', 'card_age_days', 'distance_km'))
    WHERE isfinite(x)
), bins AS (
    SELECT *, unnest(generate_series(1, if(lo = hi, 1, 20)))::INT AS bin
    FROM (SELECT DISTINCT name, lo, hi FROM numbers)
), placed AS (
    SELECT name, x, if(lo = hi, 1, least(floor(20 * (x - lo) / (hi - lo)) + 1, 20)) AS bin FROM numbers
)
SELECT name AS column_name, bins.bin, lo + (bins.bin - 1) * (hi - lo) / 20 AS lower_edge,
    lo + bins.bin * (hi - lo) / 20 AS upper_edge, count(x) AS row_count
FROM bins LEFT JOIN placed USING (name, bin) GROUP BY ALL
