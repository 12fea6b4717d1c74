-- Session ids that landing exports repeat among themselves or share with stored sessions.
WITH named AS (
    SELECT string_split(path, '/')[-1] AS source_file FROM logger_exports
),
files AS (
    SELECT regexp_replace(source_file, '\.csv$', '') AS session_id FROM named WHERE ends_with(source_file, '.csv')
),
counted AS (SELECT session_id, count(*) AS n_files FROM files GROUP BY session_id)
SELECT session_id, n_files, session_id IN (SELECT session_id FROM sessions) AS stored
FROM counted
WHERE n_files > 1 OR session_id IN (SELECT session_id FROM sessions)
