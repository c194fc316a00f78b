-- Each processor's daily failure rate against the week before.
WITH decided AS (
    SELECT DISTINCT *, (approval_status = 'approved')::INT AS ok FROM card_auths WHERE approval_status IS NOT NULL
), daily AS (
    SELECT processor, auth_ts::DATE AS day, count(*) AS auths, avg(1 - ok) AS rate, sum(1 - ok) AS failed
    FROM decided WHERE processor IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.processor, d.day, d.auths, d.rate, sum(p.failed) / sum(p.auths) AS baseline_rate
    FROM daily d LEFT JOIN daily p ON d.processor = p.processor AND p.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL
)
SELECT *, (rate - baseline_rate) / nullif(sqrt(baseline_rate * (1 - baseline_rate) / auths), 0) AS z,
    coalesce(round(z, 6) > 3, false) AS alert
FROM compared
