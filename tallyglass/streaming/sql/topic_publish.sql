-- One JSON message for each authorization row.
SELECT 'auth-events' AS topic, NULL::VARCHAR AS msg_key,
    printf('{"auth_id":%d,"event_ts":"%s","merchant_id":%d,"processor":%s,"approval_status":%s,"amount":%s}',
            auth_id, strftime(auth_ts, '%Y-%m-%dT%H:%M:%S'), merchant_id,
            coalesce(to_json(processor)::VARCHAR, 'null'), coalesce(to_json(approval_status)::VARCHAR, 'null'),
            coalesce(amount::VARCHAR, 'null')) AS msg_value
FROM card_auths
