-- The greatest gap between the two tables' cumulative distributions, per numeric column.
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
), numbers AS (
    SELECT name, TRY_CAST(value AS DOUBLE) AS x, 1 AS s, 0 AS t FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM risk_customers)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    )
    UNION ALL SELECT name, TRY_CAST(value AS DOUBLE), 0, 1 FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_customers)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    )
), shares AS (
    SELECT *, sum(s) OVER upto / nullif(sum(s) OVER whole, 0) - sum(t) OVER upto / nullif(sum(t) OVER whole, 0) AS gap
    FROM numbers WHERE isfinite(x) WINDOW upto AS (PARTITION BY name ORDER BY x), whole AS (PARTITION BY name)
)
SELECT name AS variable, coalesce(sum(s), 0)::BIGINT AS src_count, coalesce(sum(t), 0)::BIGINT AS trg_count,
    max(abs(gap)) AS max_gap
FROM columns LEFT JOIN shares USING (name)
WHERE src_type = trg_type AND src_type SIMILAR TO '(tiny|small|big)?int|float|double' AND name NOT IN ('cust_xref_id',
    'portfolio_id')
GROUP BY name
