WITH times AS (
  SELECT session_id, started_at, generate_subscripts(string_split(segment_times, ','), 1) AS lap,
         unnest(string_split(segment_times, ',')) AS listed
  FROM sessions
  WHERE regexp_full_match(segment_times, '[0-9]+:[0-9]+(\.[0-9]+)?(,[0-9]+:[0-9]+(\.[0-9]+)?)*')
),
lengths AS (
  SELECT *, CAST(round((CAST(split_part(listed, ':', 1) AS DOUBLE) * 60 + CAST(split_part(listed, ':', 2) AS DOUBLE)) * 1e6) AS BIGINT) AS us
  FROM times
),
ends AS (SELECT *, CAST(sum(us) OVER (PARTITION BY session_id ORDER BY lap) AS BIGINT) AS end_us FROM lengths),
laps AS (
  SELECT session_id, lap, us, started_at + to_microseconds(end_us - us) AS lap_start, started_at + to_microseconds(end_us) AS lap_end
  FROM ends
),
cells AS (
  SELECT session_id, ts, greatest(min(value), 0) AS speed
  FROM sensor_readings LEFT JOIN sensors USING (sensor_name)
  WHERE sensor_name = 'GPS Speed'
  GROUP BY session_id, ts
  HAVING count(value) = count(*) AND min(value) = max(value) AND isfinite(min(value))
     AND NOT coalesce(min(value) < min(min_range) AND min(max_range) IS NOT NULL OR min(value) > min(max_range) AND min(min_range) IS NOT NULL, false)
),
placed AS (
  SELECT c.*, l.lap FROM cells c JOIN laps l ON l.session_id = c.session_id AND c.ts >= l.lap_start AND c.ts < l.lap_end
),
fastest AS (
  SELECT session_id, arg_min(lap, (l.lap_end > last, us, lap)) AS fastest
  FROM laps l JOIN (SELECT session_id, max(ts) AS last FROM cells GROUP BY session_id) USING (session_id)
  WHERE (session_id, lap) IN (SELECT (session_id, lap) FROM placed)
  GROUP BY session_id
),
moves AS (
  SELECT *, (epoch_us(ts) - epoch_us(first(ts) OVER w)) / 1e6 AS to_s,
         coalesce((speed + lag(speed) OVER w) / 2 / 3.6 * (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6, 0) AS moved
  FROM placed WINDOW w AS (PARTITION BY session_id, lap ORDER BY ts)
),
track AS (
  SELECT *, sum(moved) OVER (PARTITION BY session_id, lap ORDER BY ts ROWS UNBOUNDED PRECEDING) AS to_m FROM moves
),
steps AS (
  SELECT *, lag(to_m) OVER w AS from_m, lag(to_s) OVER w AS from_s FROM track WINDOW w AS (PARTITION BY session_id, lap ORDER BY ts)
),
marks AS (
  SELECT *, unnest(range(CAST(coalesce(floor(from_m / 10) + 1, 0) AS BIGINT), CAST(floor(to_m / 10) AS BIGINT) + 1)) * 10 AS distance_m
  FROM steps
),
points AS (
  SELECT session_id, lap, distance_m,
         coalesce(from_s + (distance_m - from_m) / (to_m - from_m) * (to_s - from_s), 0) AS time_s
  FROM marks
)
SELECT p.session_id, p.lap, p.distance_m, p.time_s, p.time_s - b.time_s AS loss_s
FROM points p
JOIN fastest f ON f.session_id = p.session_id
JOIN points b ON b.session_id = p.session_id AND b.lap = f.fastest AND b.distance_m = p.distance_m
