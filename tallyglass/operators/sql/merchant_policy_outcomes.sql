-- Fraud per category, by whether the merchant showed a refund policy at the time.
WITH answers AS (SELECT DISTINCT ON (request_id) * FROM scrapes), accepted AS (
    FROM answers WHERE status = 'completed' AND coalesce(error, '') = '' AND result IS NOT NULL
), latest AS (
    FROM accepted QUALIFY row_number() OVER (PARTITION BY website_url ORDER BY scraped_ts DESC, request_id DESC) = 1
), auths AS (SELECT DISTINCT * FROM card_auths), visits AS (
    SELECT merchant_id, scraped_ts, if(max_by(coalesce(nullif(regexp_replace(result.return_refund_policy,
        '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), ''), 'Default return and refund policy not found.'),
        request_id) = 'Default return and refund policy not found.', 'no_policy', 'has_policy') AS state
    FROM accepted GROUP BY ALL
)
SELECT merchant_category, coalesce(state, 'not_scraped') AS site_state, count(*) AS auths,
    count(DISTINCT a.merchant_id) AS merchants, count(is_fraud) AS labelled, avg(is_fraud::INT) AS fraud_rate
FROM auths a ASOF LEFT JOIN visits v ON a.merchant_id = v.merchant_id AND a.auth_ts >= v.scraped_ts GROUP BY ALL
