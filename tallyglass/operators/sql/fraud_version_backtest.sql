-- What each model version's rules flag and catch per month.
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
), flags AS (
    SELECT DISTINCT auth_id, model_version, true AS hit FROM matches JOIN fraud_rules USING (rule_id)
), trials AS (
    SELECT *, unnest((SELECT list(DISTINCT model_version) FROM fraud_rules)) AS model_version FROM auths
)
SELECT model_version, date_trunc('month', auth_ts)::DATE AS month, count(*) AS auths,
    count(*) FILTER (is_fraud) AS frauds, count(hit) AS flagged, count(hit) FILTER (is_fraud) AS caught,
    caught / nullif(flagged, 0) AS precision, caught / nullif(frauds, 0) AS recall,
    coalesce(sum(amount) FILTER (hit AND is_fraud), 0)::DECIMAL(22, 2) AS caught_amount
FROM trials LEFT JOIN flags USING (auth_id, model_version)
WHERE is_fraud IS NOT NULL AND model_version IS NOT NULL GROUP BY 1, 2
