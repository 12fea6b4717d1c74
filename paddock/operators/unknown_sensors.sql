-- Per session: channel names with readings but no exact registry match.
SELECT r.session_id, list_sort(list(DISTINCT r.sensor_name)) AS unknown_sensors, count(*) AS readings
FROM sensor_readings r
WHERE NOT EXISTS (SELECT 1 FROM sensors se WHERE se.sensor_name = r.sensor_name)
GROUP BY r.session_id
