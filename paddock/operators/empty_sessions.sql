-- Stored sessions without any reading, and whether a load was logged for them.
SELECT s.session_id, s.source_file, s.started_at, g.session_id IS NOT NULL AS logged, g.total AS logged_readings
FROM sessions s
LEFT JOIN (SELECT session_id, CAST(sum(reading_count) AS BIGINT) AS total FROM ingestion_log GROUP BY session_id) g
  ON g.session_id = s.session_id
WHERE NOT EXISTS (SELECT 1 FROM sensor_readings r WHERE r.session_id = s.session_id)
