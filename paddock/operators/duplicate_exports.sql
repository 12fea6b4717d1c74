-- Landing exports grouped by identical bytes, with whether those bytes were loaded before.
WITH files AS (
    SELECT path, sha256(content) AS packet_id FROM logger_exports
    WHERE ends_with(string_split(path, '/')[-1], '.csv')
),
grouped AS (
    SELECT packet_id, count(*) AS n_files, list_sort(list(path)) AS paths FROM files GROUP BY packet_id
)
SELECT packet_id, n_files, paths, packet_id IN (SELECT packet_id FROM ingestion_log) AS logged
FROM grouped
WHERE n_files > 1 OR packet_id IN (SELECT packet_id FROM ingestion_log)
