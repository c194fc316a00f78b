-- The ten most frequent values of each text column of the payment table.
SELECT name AS column_name, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value)::INT AS place, value,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
FROM (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM card_auths)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
) JOIN (
    SELECT column_name AS name, ordinal_position::INT AS position,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS type
    FROM information_schema.columns WHERE table_name = 'card_auths'
) USING (name)
WHERE type = 'string' AND value IS NOT NULL GROUP BY name, value QUALIFY place <= 10
