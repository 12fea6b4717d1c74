-- The stored 1 Hz rollup after a refresh: one-second buckets of all stored readings.
SELECT session_id, sensor_name, date_trunc('second', ts) AS bucket,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM sensor_readings
GROUP BY session_id, sensor_name, date_trunc('second', ts)
