-- Monthly incident count, mean resolution and detection hours, and exact 'P1' count.
SELECT date_trunc('month', incident_date AT TIME ZONE 'UTC') AS month,
       count(*) AS incident_count,
       avg((epoch_us(resolution_time) - epoch_us(detection_time)) / 3600000000.0) AS avg_resolution_time_hours,
       avg((epoch_us(detection_time) - epoch_us(incident_date)) / 3600000000.0) AS avg_detection_time_hours,
       count(*) FILTER (WHERE severity = 'P1') AS p1_incidents
FROM incidents GROUP BY 1
