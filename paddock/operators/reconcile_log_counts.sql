-- Per session: logged reading counts against the readings actually stored.
WITH logged AS (
    SELECT session_id, CAST(sum(reading_count) AS BIGINT) AS logged FROM ingestion_log GROUP BY session_id
),
stored AS (
    SELECT session_id, count(*) AS stored FROM sensor_readings GROUP BY session_id
),
keys AS (
    SELECT session_id, count(*) AS distinct_keys
    FROM (SELECT DISTINCT session_id, sensor_name, ts FROM sensor_readings)
    GROUP BY session_id
),
ids AS (
    SELECT session_id FROM ingestion_log UNION SELECT session_id FROM sensor_readings
)
SELECT i.session_id, g.logged, coalesce(s.stored, 0) AS stored, coalesce(k.distinct_keys, 0) AS distinct_keys,
       coalesce(s.stored, 0) - g.logged AS difference,
       coalesce(s.stored, 0) - g.logged = 0 AS matches
FROM ids i
LEFT JOIN logged g ON g.session_id = i.session_id
LEFT JOIN stored s ON s.session_id = i.session_id
LEFT JOIN keys k ON k.session_id = i.session_id
