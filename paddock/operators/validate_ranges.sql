-- Per session: readings and readings outside their registered sensor's advisory range.
SELECT r.session_id, count(*) AS readings,
       count(*) FILTER (WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND se.min_range IS NOT NULL AND se.max_range IS NOT NULL AND (r.value < se.min_range OR r.value > se.max_range)) AS out_of_range
FROM sensor_readings r
LEFT JOIN sensors se ON se.sensor_name = r.sensor_name
GROUP BY r.session_id
