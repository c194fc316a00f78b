-- Each category's daily payment count and its z-score.
WITH auths AS (SELECT DISTINCT * FROM card_auths), grid AS (
    SELECT merchant_category,
        unnest((SELECT generate_series(min(auth_ts)::DATE, max(auth_ts)::DATE, INTERVAL 1 DAY) FROM auths))::DATE
        AS day
    FROM (SELECT DISTINCT merchant_category FROM auths)
), daily AS (
    SELECT g.merchant_category, day, count(auth_id) AS n
    FROM grid g
    LEFT JOIN auths a ON g.merchant_category IS NOT DISTINCT FROM a.merchant_category AND day = auth_ts::DATE
    GROUP BY ALL
)
SELECT merchant_category, day, n AS auths, (n - avg(n) OVER category) / nullif(stddev_samp(n) OVER category, 0) AS z,
    coalesce(round(abs(z), 6) > 3, false) AS anomaly
FROM daily WINDOW category AS (PARTITION BY merchant_category)
