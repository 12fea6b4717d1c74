-- Readings and distinct channels per UTC day and session.
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, session_id, count(*) AS readings,
       count(DISTINCT sensor_name) AS sensors
FROM sensor_readings
GROUP BY CAST(ts AT TIME ZONE 'UTC' AS DATE), session_id
