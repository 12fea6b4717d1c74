-- The readings after compaction: every distinct row once (null equals null, NaN equals NaN).
SELECT DISTINCT ts, session_id, sensor_name, value FROM sensor_readings
