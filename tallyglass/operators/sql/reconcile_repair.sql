WITH shared AS (
    SELECT column_name
    FROM information_schema.columns
    WHERE table_name IN ('risk_customers', 'bureau_customers')
    GROUP BY column_name, data_type
    HAVING count(*) = 2
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (
        SELECT 1 AS side, cust_xref_id AS key, COLUMNS(*)::VARCHAR FROM risk_customers
        UNION ALL BY NAME
        SELECT -1 AS side, cust_xref_id AS key, COLUMNS(*)::VARCHAR FROM bureau_customers
    )
), cells AS (
    SELECT row_no, side, key, column_name, if(value = '-0.0', '0.0', value) AS value
    FROM (FROM numbered UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, side, key)))))
    SEMI JOIN shared USING (column_name)
), differing AS (
    SELECT DISTINCT key
    FROM (SELECT side, key, list(value ORDER BY column_name) AS content FROM cells GROUP BY row_no, side, key)
    GROUP BY key, content
    HAVING sum(side) <> 0
), changed AS (
    SELECT key, list(DISTINCT column_name ORDER BY column_name) AS names
    FROM (SELECT key, column_name FROM cells GROUP BY key, column_name, value HAVING sum(side) <> 0)
    GROUP BY key
), counted AS (
    SELECT key, count(*) FILTER (side = 1) AS src_rows, count(*) FILTER (side = -1) AS trg_rows,
           bool_or(side = 1 AND updated_ts::TIMESTAMP >= '2025-06-29') AS is_recent
    FROM numbered
    GROUP BY key
)
SELECT run_no, differing.key AS cust_xref_id, src_rows, trg_rows,
       CASE WHEN least(src_rows, trg_rows) > 0 THEN coalesce(names, []) END AS differing_columns
FROM differing
JOIN counted ON counted.key IS NOT DISTINCT FROM differing.key
LEFT JOIN changed ON changed.key IS NOT DISTINCT FROM differing.key
JOIN (VALUES (1), (2)) AS runs(run_no) ON run_no = 1 OR is_recent
