-- Rows, mean, minimum and maximum of every channel of every session.
SELECT session_id, sensor_name, count(*) AS n,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM sensor_readings
GROUP BY session_id, sensor_name
