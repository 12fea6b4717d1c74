WITH cells AS (
  SELECT session_id, ts, min(value) AS rpm
  FROM sensor_readings
  WHERE sensor_name = 'Crank Speed'
  GROUP BY session_id, ts
  HAVING count(value) = count(*) AND min(value) = max(value) AND isfinite(min(value))
),
held AS (
  SELECT *, (epoch_us(lead(ts) OVER (PARTITION BY session_id ORDER BY ts)) - epoch_us(ts)) / 1e6 AS seconds FROM cells
),
book AS (
  SELECT session_id,
         coalesce(sum(seconds) FILTER (WHERE seconds <= 1 AND rpm > 0), 0) AS running_s,
         coalesce(sum(rpm / 60 * seconds) FILTER (WHERE seconds <= 1 AND rpm > 0), 0) AS revolutions,
         CASE WHEN max(max_range) IS NOT NULL
              THEN coalesce(sum(seconds) FILTER (WHERE seconds <= 1 AND rpm > max_range), 0) END AS overspeed_s
  FROM held LEFT JOIN sensors ON sensor_name = 'Crank Speed'
  GROUP BY session_id
)
SELECT vehicle, session_id, started_at, running_s, revolutions, overspeed_s,
       sum(running_s) OVER so_far AS total_running_s, sum(revolutions) OVER so_far AS total_revolutions
FROM book JOIN sessions USING (session_id)
WINDOW so_far AS (PARTITION BY vehicle ORDER BY started_at, session_id ROWS UNBOUNDED PRECEDING)
