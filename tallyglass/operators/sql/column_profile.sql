-- Counts, range and moments of every column of the payment table.
SELECT name AS column_name, type AS data_type, count(k0) AS row_count, count(k0) - count(value) AS nulls,
    count(DISTINCT if(type = 'double' AND value = '-0.0', '0.0', value)) AS distinct_values,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS stddev,
    min(text) AS min_text, max(text) AS max_text
FROM (
    SELECT *,
        if(type SIMILAR TO 'bigint|double|decimal.*' AND name NOT IN ('auth_id', 'merchant_id', 'cust_xref_id')
                AND isfinite(TRY_CAST(value AS DOUBLE)), TRY_CAST(value AS DOUBLE), NULL) AS x,
        CASE WHEN type IN ('string', 'boolean', 'date') THEN value WHEN type = 'timestamp_ntz' THEN value[:19] END
        AS text
    FROM (
        SELECT column_name AS name, ordinal_position::INT AS position,
            CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS type
        FROM information_schema.columns WHERE table_name = 'card_auths'
    ) LEFT JOIN (
        FROM (SELECT 1 AS k0, COLUMNS(*)::VARCHAR FROM card_auths)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    ) USING (name)
)
GROUP BY name, type
