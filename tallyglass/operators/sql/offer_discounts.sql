-- The advertised deals on shop pages, and the discount that each claims.
WITH answers AS (SELECT DISTINCT ON (request_id) * FROM scrapes), accepted AS (
    FROM answers WHERE status = 'completed' AND coalesce(error, '') = '' AND result IS NOT NULL
), latest AS (
    FROM accepted QUALIFY row_number() OVER (PARTITION BY website_url ORDER BY scraped_ts DESC, request_id DESC) = 1
), lines AS (
    SELECT request_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT request_id, string_split(page_text, chr(10)) AS parts FROM answers)
), deals AS (
    SELECT request_id, line_no,
        TRY_CAST(replace(regexp_extract_all(found.before, '\$([0-9](?:[0-9,]*[0-9])?(?:\.[0-9][0-9]?)?)', 1)[-1], ',',
            '') AS DECIMAL(18, 2))
        AS deal_price,
        TRY_CAST(replace(found.original, ',', '') AS DECIMAL(18, 2)) AS original_price
    FROM (SELECT *, regexp_extract(line, '(?i)^(.*?)Original Price: \$([0-9](?:[0-9,]*[0-9])?(?:\.[0-9][0-9]?)?)',
        ['before', 'original']) AS found
        FROM lines)
)
SELECT *, (original_price - deal_price) / nullif(original_price, 0) AS discount
FROM deals WHERE deal_price IS NOT NULL AND original_price IS NOT NULL
