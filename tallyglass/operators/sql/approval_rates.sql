-- The approval rate overall, per dimension value and per pair of them.
WITH decided AS (
    SELECT DISTINCT *, (approval_status = 'approved')::INT AS ok FROM card_auths WHERE approval_status IS NOT NULL
), cells AS (
    SELECT k0 AS auth_id, k1 AS ok, name, value, list_position(['merchant_category', 'merchant_country',
        'merchant_size', 'issuer_country', 'issuer_bank', 'processor', 'processor_type', 'card_network', 'card_type',
        'card_tier', 'channel', 'entry_mode', 'wallet', 'device_type', 'local_currency', 'txn_type',
        'verification_method', 'verification_status', 'cross_border', 'recurring'], name) AS position
    FROM (
        FROM (SELECT auth_id AS k0, ok AS k1, COLUMNS(*)::VARCHAR FROM decided)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    ) WHERE name IN ('merchant_category', 'merchant_country', 'merchant_size', 'issuer_country', 'issuer_bank',
        'processor', 'processor_type', 'card_network', 'card_type', 'card_tier', 'channel', 'entry_mode', 'wallet',
        'device_type', 'local_currency', 'txn_type', 'verification_method', 'verification_status', 'cross_border',
        'recurring')
), slices AS (
    SELECT a.name AS dim_a, a.value AS value_a, b.name AS dim_b, b.value AS value_b, a.ok
    FROM cells a JOIN cells b ON a.auth_id = b.auth_id AND a.position < b.position
    UNION ALL SELECT name, value, 'all', NULL, ok FROM cells
    UNION ALL SELECT 'all', NULL, 'all', NULL, ok FROM decided
)
SELECT dim_a, value_a, dim_b, value_b, count(*) AS auths, sum(ok)::BIGINT AS approved, avg(ok) AS rate
FROM slices GROUP BY ALL
