-- Per vehicle and channel across its stored sessions: sessions, rows, mean, minimum and maximum.
SELECT s.vehicle, r.sensor_name, count(DISTINCT r.session_id) AS sessions, count(*) AS n,
       avg(r.value) AS avg_value, min(r.value) AS min_value, max(r.value) AS max_value
FROM sensor_readings r JOIN sessions s ON s.session_id = r.session_id
GROUP BY s.vehicle, r.sensor_name
