-- Exact quantiles of the amount per merchant category.
WITH auths AS (SELECT DISTINCT * FROM card_auths)
SELECT merchant_category, count(*) AS auths,
    quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50,
        quantile_cont(amount::DOUBLE, 0.75) AS p75, quantile_cont(amount::DOUBLE, 0.95) AS p95,
        quantile_cont(amount::DOUBLE, 0.99) AS p99
FROM auths WHERE amount IS NOT NULL GROUP BY ALL
