-- Each authorization against the strictly earlier ones of its customer and of its merchant.
WITH auths AS (SELECT DISTINCT auth_id, auth_ts, cust_xref_id, merchant_id, amount FROM card_auths), customers AS (
    SELECT a.auth_id,
        count(*) FILTER (b.auth_ts >= a.auth_ts - INTERVAL 24 HOUR) AS auths_24h,
        count(*) FILTER (b.auth_ts >= a.auth_ts - INTERVAL 30 DAY) AS auths_30d,
        avg(b.amount) FILTER (b.auth_ts >= a.auth_ts - INTERVAL 30 DAY) AS mean_amount_30d,
        (epoch_us(a.auth_ts) - epoch_us(max(b.auth_ts))) / 1e6 AS seconds_since_last,
        count(*) FILTER (b.merchant_id = a.merchant_id) = 0 AS new_merchant
    FROM auths a LEFT JOIN auths b ON b.cust_xref_id = a.cust_xref_id AND b.auth_ts < a.auth_ts
    WHERE a.cust_xref_id IS NOT NULL GROUP BY a.auth_id, a.auth_ts
), merchants AS (
    SELECT auth_id, count(*) OVER past AS merchant_auths_30d, avg(amount) OVER past AS merchant_mean_amount_30d
    FROM auths WINDOW past AS (PARTITION BY merchant_id ORDER BY auth_ts
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT auth_id, customers.* EXCLUDE (auth_id), merchants.* EXCLUDE (auth_id)
FROM merchants LEFT JOIN customers USING (auth_id)
