-- The copy's raw text columns in their declared types, with the columns lost in each row.
WITH stated AS (
    SELECT cust_xref_id,
        nullif(nullif(regexp_replace(employer_name, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), ''),
            'N/A') AS raw_employer_name, nullif(nullif(regexp_replace(income_amt,
            '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), ''), 'N/A') AS raw_income_amt,
            nullif(nullif(regexp_replace(dependents_cnt, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), ''),
            'N/A') AS raw_dependents_cnt, nullif(nullif(regexp_replace(opened_dt,
            '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), ''), 'N/A') AS raw_opened_dt,
            nullif(nullif(regexp_replace(is_homeowner, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), ''),
            'N/A') AS raw_is_homeowner
    FROM bureau_customers
)
SELECT cust_xref_id, raw_employer_name AS employer_name,
    if(raw_income_amt SIMILAR TO '-?[0-9]+(\.[0-9]+)?', TRY_CAST(raw_income_amt AS DECIMAL(12, 2)), NULL)
    AS income_amt,
    if(raw_dependents_cnt SIMILAR TO '-?[0-9]+', TRY_CAST(raw_dependents_cnt AS INT), NULL) AS dependents_cnt,
    if(raw_opened_dt SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(raw_opened_dt AS DATE), NULL) AS opened_dt,
    CASE lower(raw_is_homeowner) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_homeowner,
    list_filter([if(raw_dependents_cnt IS NOT NULL AND dependents_cnt IS NULL, 'dependents_cnt', NULL),
        if(raw_employer_name IS NOT NULL AND employer_name IS NULL, 'employer_name', NULL),
        if(raw_income_amt IS NOT NULL AND income_amt IS NULL, 'income_amt', NULL),
        if(raw_is_homeowner IS NOT NULL AND is_homeowner IS NULL, 'is_homeowner', NULL),
        if(raw_opened_dt IS NOT NULL AND opened_dt IS NULL, 'opened_dt', NULL)],
        lambda name: name IS NOT NULL) AS lost_columns
FROM stated
