-- Readings of no stored session, or outside their session's declared window.
SELECT * FROM (
    SELECT r.session_id, r.sensor_name, r.ts, r.value,
           CASE WHEN s.session_id IS NULL THEN 'no_session'
                WHEN r.ts < s.started_at THEN 'before_start'
                WHEN s.duration_s IS NOT NULL
                     AND epoch_us(r.ts) >= epoch_us(s.started_at) + CAST(s.duration_s AS BIGINT) * 1000000
                    THEN 'after_end'
           END AS reason
    FROM sensor_readings r
    LEFT JOIN sessions s ON s.session_id = r.session_id
)
WHERE reason IS NOT NULL
