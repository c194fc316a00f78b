-- The last known link of each site and channel.
WITH answers AS (SELECT DISTINCT ON (request_id) * FROM scrapes), accepted AS (
    FROM answers WHERE status = 'completed' AND coalesce(error, '') = '' AND result IS NOT NULL
), latest AS (
    FROM accepted QUALIFY row_number() OVER (PARTITION BY website_url ORDER BY scraped_ts DESC, request_id DESC) = 1
), channels AS (
    SELECT *, unnest(['contact_page', 'facebook', 'instagram']) AS channel,
        unnest([contact.contact_page, contact.social_media.facebook, contact.social_media.instagram]) AS text
    FROM (SELECT *, result.contact_information AS contact FROM accepted)
)
SELECT website_url, channel, regexp_replace(text, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS link,
    scraped_ts AS last_seen FROM channels
WHERE link NOT IN ('', 'N/A')
QUALIFY row_number() OVER (PARTITION BY website_url, channel ORDER BY scraped_ts DESC, request_id DESC) = 1
