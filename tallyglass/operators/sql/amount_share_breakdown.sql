-- Amounts by approval status and cross-border flag, with their shares.
WITH auths AS (SELECT DISTINCT * FROM card_auths)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY approval_status), 0) AS share_of_status,
    amount / nullif(sum(amount) OVER (), 0) AS share_of_total
FROM (SELECT approval_status, cross_border, count(*) AS auths, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount
    FROM auths GROUP BY ALL)
