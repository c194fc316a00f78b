-- The fraud rules as they are displayed, most confident first.
WITH rules AS (SELECT *, if(isfinite(confidence), confidence, NULL) AS finite FROM fraud_rules)
SELECT rule_id, row_number() OVER (ORDER BY finite DESC NULLS LAST, rule_id)::INT AS place, model_version,
    coalesce(array_to_string(list_transform(conditions, lambda c: '- ' || c), chr(10)), '') AS conditions_text,
    coalesce(printf('%.2f', if(abs(finite * 8) % 2 = 1, finite + sign(finite) / 1000, finite)), '')
    AS confidence_text
FROM rules
