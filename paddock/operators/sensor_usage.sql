-- Every registered or observed channel name: registration, sessions, readings and time span.
WITH used AS (
    SELECT sensor_name, count(DISTINCT session_id) AS sessions, count(*) AS readings,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM sensor_readings GROUP BY sensor_name
),
names AS (SELECT sensor_name FROM sensors UNION SELECT sensor_name FROM sensor_readings)
SELECT n.sensor_name, n.sensor_name IN (SELECT sensor_name FROM sensors) AS registered,
       coalesce(u.sessions, 0) AS sessions, coalesce(u.readings, 0) AS readings, u.first_ts, u.last_ts
FROM names n LEFT JOIN used u ON u.sensor_name = n.sensor_name
