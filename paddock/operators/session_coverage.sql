-- How completely each session was recorded: span, distinct instants and share of expected samples.
WITH c AS (
    SELECT s.session_id, min(r.ts) AS first_ts, max(r.ts) AS last_ts,
           count(DISTINCT r.ts) AS samples, count(DISTINCT r.sensor_name) AS channels,
           CAST(any_value(s.sample_rate_hz) AS BIGINT) * any_value(s.duration_s) AS expected
    FROM sessions s JOIN sensor_readings r ON r.session_id = s.session_id
    GROUP BY s.session_id
)
SELECT session_id, first_ts, last_ts, samples, channels, expected,
       CASE WHEN expected IS NULL OR expected = 0 THEN NULL ELSE samples / CAST(expected AS DOUBLE) END AS completeness
FROM c
