-- Each site's current ways to pay, and how many sites accept each.
WITH answers AS (SELECT DISTINCT ON (request_id) * FROM scrapes), accepted AS (
    FROM answers WHERE status = 'completed' AND coalesce(error, '') = '' AND result IS NOT NULL
), latest AS (
    FROM accepted QUALIFY row_number() OVER (PARTITION BY website_url ORDER BY scraped_ts DESC, request_id DESC) = 1
), modes AS (
    SELECT website_url, lower(regexp_replace(unnest(result.payment_mode), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '',
        'g')) AS payment_mode,
        generate_subscripts(result.payment_mode, 1) AS position
    FROM latest
)
SELECT website_url, payment_mode, min(position)::INT AS place, count(*) OVER (PARTITION BY payment_mode) AS sites
FROM modes WHERE payment_mode <> '' GROUP BY website_url, payment_mode
