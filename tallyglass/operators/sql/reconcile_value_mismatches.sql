-- Lost, gained and changed values per column and market, from all pairs of rows with equal keys.
WITH columns AS (
    SELECT name, s.position AS src_position, t.position AS trg_position, s.type AS src_type, t.type AS trg_type,
        if(regexp_matches(lower(name), 'amt|cnt|id|score|val'), 'NUMERIC', 'CATEGORICAL') AS class_by_name
    FROM (
        SELECT column_name AS name, ordinal_position::INT AS position,
            CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS type
        FROM information_schema.columns WHERE table_name = 'risk_customers'
    ) s FULL JOIN (
        SELECT column_name AS name, ordinal_position::INT AS position,
            CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS type
        FROM information_schema.columns WHERE table_name = 'bureau_customers'
    ) t USING (name)
), pairs AS (
    SELECT name, k0 AS key, s.k1 AS segment, s.value AS src, t.value AS trg, src_type, trg_type, class_by_name
    FROM (
        FROM (SELECT cust_xref_id AS k0, if(cust_mkt_cd = 'US', 'US', 'INTL') AS k1,
            COLUMNS(*)::VARCHAR FROM risk_customers)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    ) s
    JOIN (
        FROM (SELECT cust_xref_id AS k0, COLUMNS(*)::VARCHAR FROM bureau_customers)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    ) t USING (name, k0) JOIN columns USING (name)
), compared AS (
    SELECT *, if(src_type IN ('float', 'double'), TRY_CAST(src AS DOUBLE) IS DISTINCT FROM TRY_CAST(trg AS DOUBLE),
            src IS DISTINCT FROM trg) AS differs
    FROM pairs WHERE src_type = trg_type AND name <> 'cust_xref_id'
)
SELECT name AS variable, segment, count(*) AS pairs,
    count(*) FILTER (differs AND trg IS NULL) AS lost,
    count(*) FILTER (differs AND src IS NULL) AS gained,
    count(*) FILTER (differs AND src IS NOT NULL AND trg IS NOT NULL) AS changed,
    min(key) FILTER (differs) AS example_key
FROM compared GROUP BY ALL
