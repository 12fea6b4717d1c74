-- Exports a load still has to consider: bytes not logged before, first file by path per bytes.
WITH named AS (
    SELECT path, string_split(path, '/')[-1] AS source_file, sha256(content) AS packet_id FROM logger_exports
),
files AS (
    SELECT path, source_file, regexp_replace(source_file, '\.csv$', '') AS session_id, packet_id
    FROM named WHERE ends_with(source_file, '.csv')
),
fresh AS (
    SELECT *, row_number() OVER (PARTITION BY packet_id ORDER BY path) AS nth
    FROM files
    WHERE packet_id NOT IN (SELECT packet_id FROM ingestion_log WHERE packet_id IS NOT NULL)
)
SELECT path, source_file, session_id, packet_id FROM fresh WHERE nth = 1
