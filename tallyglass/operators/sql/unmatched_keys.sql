-- The keys that only one customer table has, with their row counts.
SELECT 'src_only' AS side, cust_xref_id, count(*) AS row_count
FROM risk_customers ANTI JOIN bureau_customers USING (cust_xref_id) GROUP BY ALL
UNION ALL
SELECT 'trg_only', cust_xref_id, count(*)
FROM bureau_customers ANTI JOIN risk_customers USING (cust_xref_id) GROUP BY ALL
