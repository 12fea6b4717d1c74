-- Every reading outside its registered sensor's advisory range, with the bounds.
SELECT r.session_id, r.sensor_name, r.ts, r.value, se.min_range, se.max_range
FROM sensor_readings r
JOIN sensors se ON se.sensor_name = r.sensor_name
WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND se.min_range IS NOT NULL AND se.max_range IS NOT NULL AND (r.value < se.min_range OR r.value > se.max_range)
