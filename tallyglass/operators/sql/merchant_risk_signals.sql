-- Six warning signs of a fraudulent shop, per site.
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
), pages AS (
    SELECT website_url, lower(page_text) AS page, list_sort(list_distinct(list_transform(coalesce(result.payment_mode,
        []), lambda x: nullif(regexp_replace(x, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), '')))) AS modes,
        request_id IN (SELECT request_id FROM deals WHERE original_price > 0 AND deal_price * 5 <= original_price)
        AS low_prices
    FROM latest
)
SELECT website_url, NOT regexp_matches(page, '(^|[^\pL\pN_])verified($|[^\pL\pN_])') AS unverified_reviews,
    low_prices,
    NOT regexp_matches(page, 'address:[^\n]*[0-9]') AS vague_contact,
    coalesce(list_bool_and(list_transform(modes, lambda m: regexp_matches(lower(m), 'crypto|transfer'))), false)
    AS insecure_payment,
    regexp_matches(page, 'hurry|act fast|limited-time|limited stock') AS urgency,
    regexp_matches(page, 'no refunds|sales are final') AS no_refunds,
    unverified_reviews::INT + low_prices::INT + vague_contact::INT + insecure_payment::INT + urgency::INT
    + no_refunds::INT AS score
FROM pages WHERE page IS NOT NULL
