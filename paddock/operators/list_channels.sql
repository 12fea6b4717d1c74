-- Channel list of one session (the busiest): registered channels by name.
-- The request's session: the stored session with the most readings, ties by id.
WITH counts AS (
    SELECT session_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi
    FROM sensor_readings
    WHERE session_id IN (SELECT session_id FROM sessions)
    GROUP BY session_id
),
busiest AS (
    SELECT session_id, lo, hi FROM counts ORDER BY n DESC, session_id LIMIT 1
),
stats AS (
    SELECT session_id, sensor_name, count(*) AS n,
           avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
    FROM sensor_readings
    WHERE session_id = (SELECT session_id FROM busiest)
    GROUP BY session_id, sensor_name
)
SELECT st.session_id, st.sensor_name, se.description, se.unit, se.data_type,
       se.min_range, se.max_range, st.n, st.avg_value, st.min_value, st.max_value,
       CASE WHEN st.min_value IS NULL AND st.max_value IS NULL THEN NULL
            WHEN st.min_value = 0 AND st.max_value = 0 THEN false
            ELSE true END AS has_signal
FROM stats st
JOIN sensors se ON se.sensor_name = st.sensor_name
ORDER BY st.sensor_name
