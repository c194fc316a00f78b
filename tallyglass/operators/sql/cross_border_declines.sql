-- Failure rates of cross-border and other payments per category, widest gap first.
WITH decided AS (
    SELECT DISTINCT *, (approval_status = 'approved')::INT AS ok FROM card_auths WHERE approval_status IS NOT NULL
), rates AS (
    SELECT merchant_category, count(*) FILTER (inside) AS inside_auths, count(*) FILTER (NOT inside) AS outside_auths,
        avg(1 - ok) FILTER (inside) AS inside_rate, avg(1 - ok) FILTER (NOT inside) AS outside_rate,
        inside_rate - outside_rate AS difference
    FROM (SELECT *, cross_border IS NOT DISTINCT FROM 'Yes' AS inside FROM decided) GROUP BY merchant_category
)
SELECT *, row_number() OVER (ORDER BY round(difference, 9) DESC NULLS LAST, merchant_category NULLS LAST)::INT AS place
FROM rates
