WITH cells AS (
  SELECT session_id, sensor_name, ts,
         CASE WHEN count(value) = count(*) AND min(value) = max(value) THEN min(value) END AS value
  FROM sensor_readings
  GROUP BY session_id, sensor_name, ts
),
oil AS (SELECT * FROM cells WHERE sensor_name = 'Oil Press' AND value IS NOT NULL),
crank AS (SELECT * FROM cells WHERE sensor_name = 'Crank Speed' AND value IS NOT NULL),
held AS (
  SELECT i.session_id, i.ts, o.value AS pressure, c.value AS speed,
         coalesce(o.value < 1.5 AND c.value > 4000 AND NOT isnan(c.value)
                  AND epoch_us(i.ts) - epoch_us(o.ts) <= 1000000 AND epoch_us(i.ts) - epoch_us(c.ts) <= 1000000, false) AS danger
  FROM (SELECT DISTINCT session_id, ts FROM cells) i
  ASOF LEFT JOIN oil o ON o.session_id = i.session_id AND i.ts >= o.ts
  ASOF LEFT JOIN crank c ON c.session_id = i.session_id AND i.ts >= c.ts
),
marked AS (
  SELECT *, coalesce(lag(danger) OVER w AND epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 1000000, false) AS goes_on
  FROM held WINDOW w AS (PARTITION BY session_id ORDER BY ts)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY session_id ORDER BY ts) AS episode FROM marked WHERE danger
)
SELECT session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples,
       MAP {'Crank Speed': max(speed), 'Oil Press': min(pressure)} AS worst
FROM numbered
GROUP BY session_id, episode
