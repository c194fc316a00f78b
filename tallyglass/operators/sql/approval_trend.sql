-- Each merchant's monthly approval rate, its change and its three-month mean.
WITH decided AS (
    SELECT DISTINCT *, (approval_status = 'approved')::INT AS ok FROM card_auths WHERE approval_status IS NOT NULL
), monthly AS (
    SELECT merchant_id, date_trunc('month', auth_ts)::DATE AS month, count(*) AS auths, avg(ok) AS rate
    FROM decided GROUP BY ALL
)
SELECT m.*, m.rate - max(p.rate) FILTER (p.month = m.month - INTERVAL 1 MONTH) AS rate_change,
    avg(p.rate) AS moving_rate
FROM monthly m
JOIN monthly p ON m.merchant_id = p.merchant_id AND p.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month
GROUP BY m.merchant_id, m.month, m.auths, m.rate
