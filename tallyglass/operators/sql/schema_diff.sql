-- The columns of both customer tables side by side, and how each can be compared.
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
)
SELECT name AS column_name, src_position, trg_position, src_type, trg_type,
    CASE WHEN src_type IS NULL THEN 'missing_in_src' WHEN trg_type IS NULL THEN 'missing_in_trg'
    WHEN src_type <> trg_type THEN 'type_differs' ELSE 'comparable' END AS status,
    if(src_type = trg_type, if(src_type SIMILAR TO '(tiny|small|big)?int|float|double', 'NUMERIC', 'CATEGORICAL'), NULL)
    AS class_by_type,
    class_by_name
FROM columns
