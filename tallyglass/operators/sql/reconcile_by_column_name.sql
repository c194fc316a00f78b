-- Metrics of all columns of equal name, classed by name, with rows paired by account reference.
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
        FROM (SELECT account_ref AS k0, if(cust_mkt_cd = 'US', 'US', 'INTL') AS k1,
            COLUMNS(*)::VARCHAR FROM risk_customers)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    ) s
    JOIN (
        FROM (SELECT bureau_ref AS k0, COLUMNS(*)::VARCHAR FROM bureau_customers)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    ) t USING (name, k0) JOIN columns USING (name)
)
SELECT name AS variable, class_by_name AS data_type, segment, count(*) AS tot_cnt,
    count(src) AS src_count, count(trg) AS trg_count,
    if(class_by_name = 'NUMERIC' AND src_type SIMILAR TO '(tiny|small|big)?int|float|double|decimal.*',
        count(*) FILTER (TRY_CAST(src AS DOUBLE) = 0), NULL) AS src_zero_count,
    if(class_by_name = 'NUMERIC' AND trg_type SIMILAR TO '(tiny|small|big)?int|float|double|decimal.*',
        count(*) FILTER (TRY_CAST(trg AS DOUBLE) = 0), NULL) AS trg_zero_count,
    if(class_by_name = 'NUMERIC' AND src_type SIMILAR TO '(tiny|small|big)?int|float|double|decimal.*',
        avg(TRY_CAST(src AS DOUBLE)), NULL) AS src_mean,
    if(class_by_name = 'NUMERIC' AND trg_type SIMILAR TO '(tiny|small|big)?int|float|double|decimal.*',
        avg(TRY_CAST(trg AS DOUBLE)), NULL) AS trg_mean
FROM pairs WHERE true GROUP BY name, segment, src_type, trg_type, class_by_name
