-- The last five events of each session, overall and per role.
WITH kept AS (
    FROM (SELECT *, unnest([NULL, role]) AS role_filter FROM episodes)
    QUALIFY row_number() OVER (PARTITION BY session_id, role_filter ORDER BY episode_id DESC) <= 5
)
SELECT session_id, role_filter,
    row_number() OVER (PARTITION BY session_id, role_filter ORDER BY episode_id)::INT AS place,
    episode_id, role, message
FROM kept
