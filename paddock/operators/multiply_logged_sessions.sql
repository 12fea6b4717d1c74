-- Sessions with more than one load in the ingestion log.
SELECT l.session_id, count(*) AS loads, min(l.loaded_at) AS first_loaded_at,
       max(l.loaded_at) AS last_loaded_at, CAST(sum(l.reading_count) AS BIGINT) AS reading_count,
       l.session_id IN (SELECT session_id FROM sessions) AS stored
FROM ingestion_log l
GROUP BY l.session_id
HAVING count(*) > 1
