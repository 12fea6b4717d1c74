-- Registered channels per session with specs, statistics and the signal flag.
WITH stats AS (
    SELECT session_id, sensor_name, count(*) AS n,
           avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
    FROM sensor_readings
    GROUP BY session_id, sensor_name
)
SELECT st.session_id, st.sensor_name, se.description, se.unit, se.data_type,
       se.min_range, se.max_range, st.n, st.avg_value, st.min_value, st.max_value,
       CASE WHEN st.min_value IS NULL AND st.max_value IS NULL THEN NULL
            WHEN st.min_value = 0 AND st.max_value = 0 THEN false
            ELSE true END AS has_signal
FROM stats st
JOIN sensors se ON se.sensor_name = st.sensor_name
