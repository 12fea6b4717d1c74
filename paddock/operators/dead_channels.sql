-- Registered channels that read exactly zero throughout a session.
WITH stats AS (
    SELECT session_id, sensor_name, count(*) AS n, min(value) AS min_value, max(value) AS max_value
    FROM sensor_readings
    GROUP BY session_id, sensor_name
)
SELECT st.session_id, st.sensor_name, st.n
FROM stats st
JOIN sensors se ON se.sensor_name = st.sensor_name
WHERE st.min_value = 0 AND st.max_value = 0
