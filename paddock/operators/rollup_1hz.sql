-- One-second buckets per session and channel with mean, minimum and maximum.
SELECT session_id, sensor_name, date_trunc('second', ts) AS bucket,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM sensor_readings
GROUP BY session_id, sensor_name, date_trunc('second', ts)
