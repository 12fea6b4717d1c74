-- The 1 Hz feed: rollup rows of registered channels of stored sessions, in the raw feed's columns.
WITH rollup AS (
    SELECT session_id, sensor_name, date_trunc('second', ts) AS bucket,
           avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
    FROM sensor_readings
    GROUP BY session_id, sensor_name, date_trunc('second', ts)
)
SELECT r.session_id, r.sensor_name, se.unit, r.bucket AS ts,
       (epoch_us(r.bucket) - epoch_us(s.started_at)) / 1e6 AS t_seconds,
       r.avg_value AS value, r.avg_value, r.min_value, r.max_value
FROM rollup r
JOIN sessions s ON s.session_id = r.session_id
JOIN sensors se ON se.sensor_name = r.sensor_name
