-- The facts and the Markdown report of each site.
WITH answers AS (SELECT DISTINCT ON (request_id) * FROM scrapes), accepted AS (
    FROM answers WHERE status = 'completed' AND coalesce(error, '') = '' AND result IS NOT NULL
), latest AS (
    FROM accepted QUALIFY row_number() OVER (PARTITION BY website_url ORDER BY scraped_ts DESC, request_id DESC) = 1
), facts AS (
    SELECT website_url, request_id,
        len(list_sort(list_distinct(list_transform(coalesce(list_transform(result.products, lambda p: p.name), []),
            lambda x: nullif(regexp_replace(x, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'),
            '')))))::INT AS products,
        len(list_sort(list_distinct(list_transform(coalesce(list_transform(result.products, lambda p: p.vendor), []),
            lambda x: nullif(regexp_replace(x, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'),
            '')))))::INT AS vendor_count,
        list_sort(list_distinct(list_transform(coalesce(result.payment_mode, []), lambda x: nullif(regexp_replace(x,
            '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), '')))) AS payment_modes,
        nullif(regexp_replace(result.return_refund_policy, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'),
            '') AS refund_policy,
        nullif(regexp_replace(result.contact_information.contact_page, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '',
            'g'), '') AS contact_page
    FROM latest
)
SELECT *, if(request_id IS NULL, 'Error analyzing URL', concat_ws(repeat(chr(10), 2),
        '# Merchant report: ' || website_url, 'From scrape ' || request_id || '.',
        '## Range', products || ' products from ' || vendor_count || ' vendors.',
        '## Ways to pay', if(payment_modes = [], 'None found.', array_to_string(payment_modes, ', ')),
        '## Refund policy', coalesce(refund_policy, 'None found.'),
        '## Contact', coalesce(contact_page, 'None found.'))) AS report
FROM (SELECT DISTINCT website_url FROM scrapes WHERE regexp_replace(website_url,
    '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') <> '')
LEFT JOIN facts USING (website_url)
