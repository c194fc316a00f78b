-- Pearson's coefficient of every two numeric customer columns.
WITH names AS (
    SELECT name FROM (
        SELECT column_name AS name, ordinal_position::INT AS position,
            CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS type
        FROM information_schema.columns WHERE table_name = 'risk_customers'
    )
    WHERE type SIMILAR TO 'bigint|double|decimal.*' AND name NOT IN ('cust_xref_id', 'portfolio_id')
), numbers AS MATERIALIZED (
    SELECT k0, name, TRY_CAST(value AS DOUBLE) AS x
    FROM (
        FROM (SELECT row_number() OVER () AS k0, COLUMNS(*)::VARCHAR FROM risk_customers)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    ) SEMI JOIN names USING (name) WHERE isfinite(x)
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS row_count,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM numbers a JOIN numbers b ON a.k0 = b.k0 AND a.name < b.name GROUP BY ALL
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(row_count, 0) AS row_count, correlation
FROM names a JOIN names b ON a.name < b.name LEFT JOIN measured ON column_a = a.name AND column_b = b.name
