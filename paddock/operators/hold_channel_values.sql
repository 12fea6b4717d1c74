WITH cells AS (
  SELECT session_id, sensor_name, ts,
         CASE WHEN count(value) = count(*) AND min(value) = max(value) THEN min(value) END AS value
  FROM sensor_readings
  GROUP BY session_id, sensor_name, ts
),
entries AS (SELECT * FROM cells WHERE value IS NOT NULL),
grid AS (
  SELECT i.session_id, n.sensor_name, i.ts
  FROM (SELECT DISTINCT session_id, ts FROM cells) i
  JOIN (SELECT DISTINCT session_id, sensor_name FROM entries) n ON n.session_id = i.session_id
)
SELECT g.session_id, g.sensor_name, g.ts, e.value, e.ts AS value_ts
FROM grid g
ASOF JOIN entries e ON e.session_id = g.session_id AND e.sensor_name = g.sensor_name AND g.ts >= e.ts
