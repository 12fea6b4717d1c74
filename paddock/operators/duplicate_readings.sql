-- Reading keys stored more than once: exact repeats versus conflicting values.
SELECT session_id, sensor_name, ts, count(*) AS n_rows,
       count(DISTINCT value) + CASE WHEN count(value) < count(*) THEN 1 ELSE 0 END AS n_values,
       count(DISTINCT value) + CASE WHEN count(value) < count(*) THEN 1 ELSE 0 END > 1 AS conflicting
FROM sensor_readings
GROUP BY session_id, sensor_name, ts
HAVING count(*) > 1
