-- Per session, Pearson correlation of throttle position and engine speed over shared instants.
WITH x AS (
    SELECT session_id, ts, avg(value) AS v FROM sensor_readings
    WHERE sensor_name = 'Throttle Pos' AND value IS NOT NULL AND isfinite(value)
    GROUP BY session_id, ts
),
y AS (
    SELECT session_id, ts, avg(value) AS v FROM sensor_readings
    WHERE sensor_name = 'Crank Speed' AND value IS NOT NULL AND isfinite(value)
    GROUP BY session_id, ts
),
pairs AS (
    SELECT x.session_id, x.v AS xv, y.v AS yv FROM x JOIN y ON x.session_id = y.session_id AND x.ts = y.ts
)
SELECT session_id, 'Throttle Pos' AS first_channel, 'Crank Speed' AS second_channel, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(xv) > 0 AND stddev_samp(yv) > 0 THEN corr(xv, yv) END AS correlation
FROM pairs
GROUP BY session_id
