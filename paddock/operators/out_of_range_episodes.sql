-- Runs of consecutive out-of-range instants per bounded channel, with the value farthest outside.
WITH bounded AS (
    SELECT r.session_id, r.sensor_name, r.ts, r.value, se.min_range, se.max_range,
           coalesce(r.value IS NOT NULL AND NOT isnan(r.value)
                    AND (r.value < se.min_range OR r.value > se.max_range), false) AS oor
    FROM sensor_readings r JOIN sensors se ON se.sensor_name = r.sensor_name
    WHERE se.min_range IS NOT NULL AND se.max_range IS NOT NULL
),
instants AS (
    SELECT session_id, sensor_name, ts, bool_or(oor) AS oor FROM bounded GROUP BY session_id, sensor_name, ts
),
grouped AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, sensor_name ORDER BY ts)
              - row_number() OVER (PARTITION BY session_id, sensor_name, oor ORDER BY ts) AS grp
    FROM instants
),
episodes AS (
    SELECT session_id, sensor_name, grp, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples
    FROM grouped WHERE oor GROUP BY session_id, sensor_name, grp
),
worst AS (
    SELECT g.session_id, g.sensor_name, g.grp, b.value,
           row_number() OVER (
               PARTITION BY g.session_id, g.sensor_name, g.grp
               ORDER BY CASE WHEN b.value < b.min_range THEN b.min_range - b.value ELSE b.value - b.max_range END DESC,
                        b.value DESC) AS pick
    FROM grouped g
    JOIN bounded b ON b.session_id = g.session_id AND b.sensor_name = g.sensor_name AND b.ts = g.ts
    WHERE g.oor AND b.oor
)
SELECT e.session_id, e.sensor_name, e.start_ts, e.end_ts, e.samples, w.value AS worst_value
FROM episodes e
JOIN worst w ON w.session_id = e.session_id AND w.sensor_name = e.sensor_name AND w.grp = e.grp AND w.pick = 1
