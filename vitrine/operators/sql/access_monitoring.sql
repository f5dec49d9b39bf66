-- Accesses and latest access per user, action and zone as stored.
SELECT user_id, action_type, data_zone, count(*) AS access_count, max(accessed_at) AS last_access
FROM access_audit GROUP BY user_id, action_type, data_zone
