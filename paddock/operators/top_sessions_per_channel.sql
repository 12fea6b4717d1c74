-- For each registered channel, the three sessions with the highest peak value.
WITH peaks AS (
    SELECT r.sensor_name, r.session_id, max(r.value) AS peak
    FROM sensor_readings r JOIN sensors se ON se.sensor_name = r.sensor_name
    WHERE r.value IS NOT NULL AND NOT isnan(r.value)
    GROUP BY r.sensor_name, r.session_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_name ORDER BY peak DESC, session_id) AS rnk FROM peaks
)
SELECT sensor_name, CAST(rnk AS INTEGER) AS rank, session_id, peak FROM ranked WHERE rnk <= 3
