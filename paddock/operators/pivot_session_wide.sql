-- The busiest session as wide samples: per instant, each channel's single value (null when rows disagree).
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
entries AS (
    SELECT session_id, ts, sensor_name,
           CASE WHEN count(DISTINCT value) = 1 AND count(value) = count(*) THEN max(value) END AS v
    FROM sensor_readings
    WHERE session_id = (SELECT session_id FROM busiest)
    GROUP BY session_id, ts, sensor_name
)
SELECT session_id, ts, map_from_entries(list(struct_pack(k := sensor_name, v := v))) AS channel_values
FROM entries
GROUP BY session_id, ts
