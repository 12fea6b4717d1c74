-- Rows breaking each key, not-null, domain and reference rule of the stored tables.
SELECT 'sessions' AS table_name, 'not_null' AS rule,
       count(*) FILTER (WHERE session_id IS NULL OR source_file IS NULL OR started_at IS NULL OR sample_rate_hz IS NULL) AS n_rows
FROM sessions
UNION ALL
SELECT 'sessions', 'unique_id', coalesce(CAST(sum(c) AS BIGINT), 0)
FROM (SELECT count(*) AS c FROM sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1)
UNION ALL
SELECT 'sessions', 'unique_file', coalesce(CAST(sum(c) AS BIGINT), 0)
FROM (SELECT count(*) AS c FROM sessions WHERE source_file IS NOT NULL GROUP BY source_file HAVING count(*) > 1)
UNION ALL
SELECT 'sensors', 'not_null', count(*) FILTER (WHERE sensor_name IS NULL OR data_type IS NULL) FROM sensors
UNION ALL
SELECT 'sensors', 'unique_id', coalesce(CAST(sum(c) AS BIGINT), 0)
FROM (SELECT count(*) AS c FROM sensors WHERE sensor_name IS NOT NULL GROUP BY sensor_name HAVING count(*) > 1)
UNION ALL
SELECT 'sensors', 'data_type', count(*) FILTER (WHERE data_type NOT IN ('integer', 'float', 'boolean')) FROM sensors
UNION ALL
SELECT 'sensors', 'range_order',
       count(*) FILTER (WHERE min_range IS NOT NULL AND max_range IS NOT NULL AND NOT (max_range > min_range))
FROM sensors
UNION ALL
SELECT 'sensor_readings', 'not_null',
       count(*) FILTER (WHERE ts IS NULL OR session_id IS NULL OR sensor_name IS NULL)
FROM sensor_readings
UNION ALL
SELECT 'sensor_readings', 'unique_id', coalesce(CAST(sum(c) AS BIGINT), 0)
FROM (SELECT count(*) AS c FROM sensor_readings
      WHERE session_id IS NOT NULL AND sensor_name IS NOT NULL AND ts IS NOT NULL
      GROUP BY session_id, sensor_name, ts HAVING count(*) > 1)
UNION ALL
SELECT 'ingestion_log', 'not_null',
       count(*) FILTER (WHERE packet_id IS NULL OR session_id IS NULL OR source_file IS NULL
                        OR row_count IS NULL OR reading_count IS NULL)
FROM ingestion_log
UNION ALL
SELECT 'ingestion_log', 'unique_id', coalesce(CAST(sum(c) AS BIGINT), 0)
FROM (SELECT count(*) AS c FROM ingestion_log WHERE packet_id IS NOT NULL GROUP BY packet_id HAVING count(*) > 1)
UNION ALL
SELECT 'ingestion_log', 'session_fk',
       count(*) FILTER (WHERE session_id IS NOT NULL
                        AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL))
FROM ingestion_log
