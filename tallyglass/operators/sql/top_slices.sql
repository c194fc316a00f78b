-- The ten dimension values whose approval rate stands out most, without the findings' wording.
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
    SELECT name AS dimension, value, count(*) AS auths, avg(ok) AS rate, (SELECT avg(ok) FROM decided) AS overall_rate
    FROM cells GROUP BY name, value
), scored AS (SELECT *, abs(rate - overall_rate) * sqrt(auths) AS score FROM slices)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, dimension, value NULLS LAST)::INT AS place, *
FROM scored QUALIFY place <= 10
