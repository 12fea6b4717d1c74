-- Raw feed of the busiest session from the middle instant of its readings on (inclusive).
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
raw AS (
    SELECT r.session_id, r.sensor_name, r.ts,
           (epoch_us(r.ts) - epoch_us(s.started_at)) / 1e6 AS t_seconds,
           r.value, r.value AS avg_value, r.value AS min_value, r.value AS max_value
    FROM sensor_readings r
    JOIN sessions s ON s.session_id = r.session_id
    JOIN sensors se ON se.sensor_name = r.sensor_name
    WHERE r.session_id = (SELECT session_id FROM busiest)
)
SELECT * FROM raw
WHERE epoch_us(ts) >= (SELECT (epoch_us(lo) + epoch_us(hi)) // 2 FROM busiest)
