-- The session list: every catalog row, oldest session first.
SELECT s.session_id, s.source_file, s.vehicle, s.racer, s.championship, s.session_name,
       s.started_at, s.duration_s, s.sample_rate_hz, l.reading_count, l.loaded_at
FROM sessions s
LEFT JOIN ingestion_log l ON l.session_id = s.session_id
ORDER BY s.started_at, s.session_id
