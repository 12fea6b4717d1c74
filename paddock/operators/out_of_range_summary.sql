-- Per session and bounded channel: readings below and above the advisory range and their share.
WITH c AS (
    SELECT r.session_id, r.sensor_name, count(*) AS n,
           count(*) FILTER (WHERE NOT isnan(r.value) AND r.value < se.min_range) AS below,
           count(*) FILTER (WHERE NOT isnan(r.value) AND r.value > se.max_range) AS above
    FROM sensor_readings r
    JOIN sensors se ON se.sensor_name = r.sensor_name
    WHERE se.min_range IS NOT NULL AND se.max_range IS NOT NULL
    GROUP BY r.session_id, r.sensor_name
)
SELECT session_id, sensor_name, n, below, above, below + above AS out_of_range,
       (below + above) / CAST(n AS DOUBLE) AS share
FROM c
