-- Access-log rows, expired when older than one year before 2024-04-01 00:00 UTC.
SELECT user_id, action_type, data_zone, dataset, accessed_at, status,
       accessed_at < TIMESTAMPTZ '2023-04-01 00:00:00+00' AS expired
FROM access_audit
