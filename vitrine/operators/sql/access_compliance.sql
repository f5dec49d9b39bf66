-- Share of accesses allowed by group membership and the zone permission matrix, per zone.
WITH allowed AS (
  SELECT DISTINCT m.user_id, lower(trim(g.data_zone)) AS zone, lower(trim(g.action_type)) AS action
  FROM group_members m JOIN zone_grants g ON m.group_name = g.group_name),
a AS (
  SELECT lower(trim(x.data_zone)) AS data_zone, al.user_id IS NOT NULL AS ok
  FROM access_audit x
  LEFT JOIN allowed al ON x.user_id = al.user_id
     AND lower(trim(x.data_zone)) = al.zone AND lower(trim(x.action_type)) = al.action)
SELECT data_zone, count(*) AS total_accesses, count(*) FILTER (WHERE ok) AS allowed_accesses,
       100.0 * count(*) FILTER (WHERE ok) / count(*) AS compliance_rate
FROM a GROUP BY data_zone
