-- Chi-square and Cramer's V of every two categorical payment columns.
WITH auths AS (SELECT DISTINCT * FROM card_auths), cells AS (FROM (
    FROM (SELECT auth_id AS k0, COLUMNS(*)::VARCHAR FROM auths)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
) WHERE name IN ('merchant_category', 'merchant_country', 'merchant_size', 'issuer_country', 'issuer_bank',
    'processor', 'processor_type', 'card_network', 'card_type', 'card_tier', 'channel', 'entry_mode', 'wallet',
    'device_type', 'local_currency', 'txn_type', 'verification_method', 'verification_status', 'cross_border',
    'recurring', 'approval_status')), margins AS (
    SELECT name, value, count(*) AS n, count(*) OVER (PARTITION BY name) AS kinds, (SELECT count(*) FROM auths) AS total
    FROM cells GROUP BY name, value
), seen AS (
    SELECT a.name AS name_a, a.value AS value_a, b.name AS name_b, b.value AS value_b, count(*) AS observed
    FROM cells a JOIN cells b ON a.k0 = b.k0 AND a.name < b.name GROUP BY ALL
)
SELECT a.name AS column_a, b.name AS column_b, a.kinds AS values_a, b.kinds AS values_b,
    sum(pow(coalesce(observed, 0) - a.n * b.n / a.total, 2) / (a.n * b.n / a.total)) AS chi_square,
    sqrt(chi_square / nullif(a.total * (least(a.kinds, b.kinds) - 1), 0)) AS cramers_v
FROM margins a JOIN margins b ON a.name < b.name
LEFT JOIN seen ON name_a = a.name AND value_a IS NOT DISTINCT FROM a.value
    AND name_b = b.name AND value_b IS NOT DISTINCT FROM b.value
GROUP BY a.name, b.name, a.kinds, b.kinds, a.total
