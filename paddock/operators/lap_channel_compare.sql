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
ranked AS (
  SELECT s.session_id, s.racer, row_number() OVER (ORDER BY count(r.session_id) DESC, s.session_id) AS place
  FROM sessions s LEFT JOIN sensor_readings r ON r.session_id = s.session_id
  WHERE s.session_id IN (SELECT session_id FROM laps)
  GROUP BY s.session_id, s.racer
),
stats AS (
  SELECT k.place, l.lap, r.sensor_name, count(*) AS n, avg(r.value) AS mean, min(r.value) AS low, max(r.value) AS high
  FROM sensor_readings r
  JOIN ranked k ON k.session_id = r.session_id AND k.place <= 2
  JOIN laps l ON l.session_id = r.session_id AND r.ts >= l.lap_start AND r.ts < l.lap_end
  GROUP BY ALL
)
SELECT lap, sensor_name, (SELECT racer FROM ranked WHERE place = 1) AS racer_a, (SELECT racer FROM ranked WHERE place = 2) AS racer_b,
       coalesce(a.n, 0) AS n_a, a.mean AS avg_a, a.low AS min_a, a.high AS max_a,
       coalesce(b.n, 0) AS n_b, b.mean AS avg_b, b.low AS min_b, b.high AS max_b
FROM (SELECT * FROM stats WHERE place = 1) a
FULL JOIN (SELECT * FROM stats WHERE place = 2) b USING (lap, sensor_name)
