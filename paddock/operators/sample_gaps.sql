-- Dropouts: consecutive distinct instants of a channel more than one second apart.
WITH instants AS (SELECT DISTINCT session_id, sensor_name, ts FROM sensor_readings),
nxt AS (
    SELECT *, lead(ts) OVER (PARTITION BY session_id, sensor_name ORDER BY ts) AS next_ts FROM instants
)
SELECT session_id, sensor_name, ts AS gap_start, next_ts AS gap_end,
       (epoch_us(next_ts) - epoch_us(ts)) / 1e6 AS gap_seconds
FROM nxt
WHERE next_ts IS NOT NULL AND epoch_us(next_ts) - epoch_us(ts) > 1000000
