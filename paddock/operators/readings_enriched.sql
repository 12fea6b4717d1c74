-- The raw feed: registered readings of stored sessions with unit and seconds since session start.
SELECT r.session_id, r.sensor_name, se.unit, r.ts,
       (epoch_us(r.ts) - epoch_us(s.started_at)) / 1e6 AS t_seconds,
       r.value, r.value AS avg_value, r.value AS min_value, r.value AS max_value
FROM sensor_readings r
JOIN sessions s ON s.session_id = r.session_id
JOIN sensors se ON se.sensor_name = r.sensor_name
