WITH cells AS (
  SELECT session_id, ts, sensor_name, min(value) AS value
  FROM sensor_readings
  WHERE sensor_name IN ('Crank Speed', 'Throttle Pos', 'Lambda 1')
  GROUP BY session_id, ts, sensor_name
  HAVING count(value) = count(*) AND min(value) = max(value) AND isfinite(min(value))
)
SELECT s.vehicle,
       CAST(floor(a.value / 500) * 500 AS BIGINT) AS speed_bin,
       CAST(floor(b.value / 10) * 10 AS BIGINT) AS throttle_bin,
       count(*) AS samples, avg(c.value) AS avg_lambda, min(c.value) AS min_lambda, max(c.value) AS max_lambda
FROM cells a
JOIN cells b ON b.session_id = a.session_id AND b.ts = a.ts AND b.sensor_name = 'Throttle Pos'
JOIN cells c ON c.session_id = a.session_id AND c.ts = a.ts AND c.sensor_name = 'Lambda 1'
JOIN sessions s ON s.session_id = a.session_id
WHERE a.sensor_name = 'Crank Speed'
GROUP BY ALL
