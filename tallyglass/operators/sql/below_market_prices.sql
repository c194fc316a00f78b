-- The offers below half of a product's median price.
WITH answers AS (SELECT DISTINCT ON (request_id) * FROM scrapes), accepted AS (
    FROM answers WHERE status = 'completed' AND coalesce(error, '') = '' AND result IS NOT NULL
), latest AS (
    FROM accepted QUALIFY row_number() OVER (PARTITION BY website_url ORDER BY scraped_ts DESC, request_id DESC) = 1
), listings AS (
    SELECT request_id, website_url, scraped_ts, position, product.name, product.vendor, product.price AS price_raw
    FROM (SELECT *, unnest(result.products) AS product,
            generate_subscripts(result.products, 1) AS position FROM accepted)
    WHERE product IS NOT NULL
), products AS (
    SELECT request_id, name, vendor, price_raw, website_url, listings, if(price IS NULL, NULL, text[:3]) AS currency,
        price
    FROM (
        SELECT *, regexp_replace(price_raw, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS text,
            TRY_CAST(replace(regexp_extract(text, '^[A-Z]{3} ([0-9](?:[0-9,]*[0-9])?(?:\.[0-9][0-9]?)?)$', 1), ',',
                '') AS DECIMAL(18, 2))
            AS price
        FROM (SELECT request_id, name, vendor, price_raw, website_url, count(*)::INT AS listings FROM listings
            GROUP BY ALL)
    )
), offers AS (
    SELECT website_url, name, vendor, currency, min(price) AS price FROM products SEMI JOIN latest USING (request_id)
    WHERE name IS NOT NULL AND vendor IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT *, median((price * 100)::BIGINT) OVER product / 100 AS market_price, count(*) OVER product AS sites
FROM offers WINDOW product AS (PARTITION BY name, vendor, currency) QUALIFY sites >= 3 AND price * 2 < market_price
