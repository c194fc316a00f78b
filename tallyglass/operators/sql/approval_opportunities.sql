-- A merchant's payments of one kind and processor, where another processor approves that kind more often.
WITH auths AS (
    SELECT DISTINCT * FROM card_auths WHERE approval_status IS NOT NULL AND processor IS NOT NULL
), rates AS (
    SELECT merchant_category, cross_border, processor, count(*) FILTER (approval_status = 'approved') / count(*) AS rate
    FROM auths GROUP BY ALL HAVING count(*) >= 30
), ranked AS (
    SELECT *, first(processor) OVER kind AS best_processor, first(rate) OVER kind AS best_rate FROM rates
    WINDOW kind AS (PARTITION BY merchant_category, cross_border ORDER BY rate DESC, processor)
)
SELECT a.merchant_id, a.merchant_category, a.cross_border, a.processor, count(*) AS auths, rate AS current_rate,
    best_processor, best_rate, count(*) * (best_rate - rate) AS extra_approvals,
    (best_rate - rate) * coalesce(sum(amount) FILTER (amount > 0), 0) AS extra_amount
FROM auths a JOIN ranked r ON a.processor = r.processor
    AND a.merchant_category IS NOT DISTINCT FROM r.merchant_category AND a.cross_border IS NOT DISTINCT FROM r.cross_border
WHERE rate < best_rate
GROUP BY a.merchant_id, a.merchant_category, a.cross_border, a.processor, rate, best_processor, best_rate
