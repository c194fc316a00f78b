-- Each fraud rule's matches, confidence and recall.
WITH auths AS (SELECT DISTINCT * FROM card_auths), conditions AS (
    SELECT rule_id, needed, unnest(regexp_extract(text, '(?s)^([^ ]*) ([^ ]*) (.*)$', ['name', 'symbol', 'literal']))
    FROM (SELECT rule_id, len(conditions) AS needed, unnest(conditions) AS text FROM fraud_rules)
), compared AS (
    SELECT k0 AS auth_id, rule_id, needed, symbol,
        CASE WHEN type = 'string' THEN (value > literal)::INT - (value < literal)::INT
        WHEN type SIMILAR TO 'bigint|double|decimal.*'
        THEN sign(TRY_CAST(value AS DOUBLE) - TRY_CAST(literal AS DOUBLE)) END AS side
    FROM (
        FROM (SELECT auth_id AS k0, COLUMNS(*)::VARCHAR FROM auths)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(lambda c: c NOT SIMILAR TO 'k[0-9]')))
    ) JOIN conditions USING (name) JOIN (
        SELECT column_name AS name, ordinal_position::INT AS position,
            CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS type
        FROM information_schema.columns WHERE table_name = 'card_auths'
    ) USING (name)
), matches AS (
    SELECT auth_id, rule_id FROM compared
    WHERE CASE symbol WHEN '==' THEN side = 0 WHEN '=' THEN side = 0 WHEN '!=' THEN side <> 0 WHEN '<' THEN side < 0
        WHEN '<=' THEN side <= 0 WHEN '>' THEN side > 0 WHEN '>=' THEN side >= 0 END
    GROUP BY auth_id, rule_id, needed HAVING count(*) = needed
)
SELECT rule_id, count(auth_id) AS matched, count(is_fraud) AS support, count(*) FILTER (is_fraud) AS frauds,
    frauds / nullif(support, 0) AS observed_confidence,
    frauds / (SELECT nullif(count(*), 0) FROM auths WHERE is_fraud) AS recall, confidence AS stated_confidence
FROM fraud_rules LEFT JOIN matches USING (rule_id) LEFT JOIN auths USING (auth_id) GROUP BY rule_id, confidence
