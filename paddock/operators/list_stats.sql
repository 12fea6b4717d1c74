-- Statistics of one session (the busiest), every channel, by name.
-- The request's session: the stored session with the most readings, ties by id.
WITH counts AS (
    SELECT session_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi
    FROM sensor_readings
    WHERE session_id IN (SELECT session_id FROM sessions)
    GROUP BY session_id
),
busiest AS (
    SELECT session_id, lo, hi FROM counts ORDER BY n DESC, session_id LIMIT 1
)
SELECT session_id, sensor_name, count(*) AS n,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM sensor_readings
WHERE session_id = (SELECT session_id FROM busiest)
GROUP BY session_id, sensor_name
ORDER BY sensor_name
