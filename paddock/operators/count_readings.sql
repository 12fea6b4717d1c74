-- Rows of the busiest session's 1 Hz feed.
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
rollup AS (
    SELECT session_id, sensor_name, date_trunc('second', ts) AS bucket,
           avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
    FROM sensor_readings
    WHERE session_id = (SELECT session_id FROM busiest)
    GROUP BY session_id, sensor_name, date_trunc('second', ts)
),
feed AS (
    SELECT r.session_id, r.sensor_name, r.bucket AS ts,
           (epoch_us(r.bucket) - epoch_us(s.started_at)) / 1e6 AS t_seconds,
           r.avg_value AS value, r.avg_value, r.min_value, r.max_value
    FROM rollup r
    JOIN sessions s ON s.session_id = r.session_id
    JOIN sensors se ON se.sensor_name = r.sensor_name
)
SELECT count(*) AS total FROM feed
