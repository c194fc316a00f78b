WITH cells AS (
    SELECT 'bureau_customers' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_customers) UNPIVOT (raw FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'risk_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM risk_customers) UNPIVOT (raw FOR column_name IN (COLUMNS(*)))
), present AS (
    SELECT dataset, column_name, regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS value
    FROM cells
    WHERE value NOT IN ('', 'N/A')
), fits AS (
    SELECT table_name AS dataset, text_columns.column_name, count(value) AS present, [
        count(*) FILTER (regexp_full_match(value, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]')),
        count(*) FILTER (regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL),
        count(*) FILTER (regexp_full_match(value, '-?\d{1,20}(\.\d{1,18})?')),
        count(*) FILTER (regexp_full_match(value, '\d{4}-\d\d-\d\d') AND year(try_cast(value AS DATE)) > 0),
        count(*) FILTER (
            regexp_full_match(value, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
            AND year(try_cast(value[:10] AS DATE)) > 0
        ),
        count(value)
    ] AS fitting
    FROM information_schema.columns AS text_columns
    LEFT JOIN present ON dataset = table_name AND present.column_name = text_columns.column_name
    WHERE data_type = 'VARCHAR' AND table_name IN ('bureau_customers', 'risk_customers')
    GROUP BY ALL
), chosen AS (
    SELECT *, coalesce(list_position([fit > 0 AND 10 * fit >= 9 * present FOR fit IN fitting], true), 6) AS choice
    FROM fits
)
SELECT dataset, column_name, ['boolean', 'bigint', 'decimal', 'date', 'timestamp', 'string'][choice] AS inferred_type,
       present, present - fitting[choice] AS lost
FROM chosen
