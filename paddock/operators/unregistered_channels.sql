-- Channel names the registry lacks, with their spread and the single registered name they match loosely.
WITH unreg AS (
    SELECT sensor_name, count(DISTINCT session_id) AS sessions, count(*) AS readings,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM sensor_readings r
    WHERE NOT EXISTS (SELECT 1 FROM sensors se WHERE se.sensor_name = r.sensor_name)
    GROUP BY sensor_name
),
loose AS (
    SELECT sensor_name, trim(regexp_replace(lower(sensor_name), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS k
    FROM sensors
),
near AS (
    SELECT u.sensor_name, CASE WHEN count(l.sensor_name) = 1 THEN min(l.sensor_name) END AS near_match
    FROM unreg u
    LEFT JOIN loose l
      ON l.k = trim(regexp_replace(lower(u.sensor_name), '[ \t\n\x0B\f\r]+', ' ', 'g'))
    GROUP BY u.sensor_name
)
SELECT u.sensor_name, u.sessions, u.readings, u.first_ts, u.last_ts, n.near_match
FROM unreg u JOIN near n ON n.sensor_name = u.sensor_name
