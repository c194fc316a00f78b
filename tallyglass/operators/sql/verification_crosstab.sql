-- Verification results per verification method and decline message.
WITH auths AS (SELECT DISTINCT * FROM card_auths)
SELECT verification_method, decline_message, count(*) FILTER (verification_status = 'passed') AS passed,
    count(*) FILTER (verification_status = 'failed') AS failed, count(*) - passed - failed AS other,
    count(*) AS auths, passed / count(*) AS passed_share, failed / count(*) AS failed_share
FROM auths WHERE decline_message IS NOT NULL GROUP BY 1, 2
