-- One health line per stored session.
WITH stats AS (
    SELECT session_id, sensor_name, count(*) AS n, min(value) AS min_value, max(value) AS max_value
    FROM sensor_readings GROUP BY session_id, sensor_name
),
channels AS (
    SELECT st.session_id, count(*) AS channels,
           count(*) FILTER (WHERE se.sensor_name IS NULL) AS unknown_channels,
           count(*) FILTER (WHERE se.sensor_name IS NOT NULL AND st.min_value = 0 AND st.max_value = 0) AS dead_channels
    FROM stats st LEFT JOIN sensors se ON se.sensor_name = st.sensor_name
    GROUP BY st.session_id
),
readings AS (
    SELECT r.session_id, count(*) AS readings,
           count(*) FILTER (WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND se.min_range IS NOT NULL
                            AND se.max_range IS NOT NULL
                            AND (r.value < se.min_range OR r.value > se.max_range)) AS out_of_range,
           min(r.ts) AS first_ts, max(r.ts) AS last_ts
    FROM sensor_readings r LEFT JOIN sensors se ON se.sensor_name = r.sensor_name
    GROUP BY r.session_id
),
loads AS (SELECT session_id, count(*) AS loads FROM ingestion_log GROUP BY session_id)
SELECT s.session_id, s.vehicle, s.started_at,
       coalesce(c.channels, 0) AS channels, coalesce(c.unknown_channels, 0) AS unknown_channels,
       coalesce(c.dead_channels, 0) AS dead_channels, coalesce(r.readings, 0) AS readings,
       coalesce(r.out_of_range, 0) AS out_of_range, r.first_ts, r.last_ts, coalesce(l.loads, 0) AS loads
FROM sessions s
LEFT JOIN channels c ON c.session_id = s.session_id
LEFT JOIN readings r ON r.session_id = s.session_id
LEFT JOIN loads l ON l.session_id = s.session_id
