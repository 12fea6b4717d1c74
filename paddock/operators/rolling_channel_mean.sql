-- Trailing five-second mean of every channel, one row per reading.
SELECT session_id, sensor_name, ts, value,
       avg(value) OVER w AS rolling_mean, count(value) OVER w AS rolling_n
FROM sensor_readings
WINDOW w AS (PARTITION BY session_id, sensor_name ORDER BY epoch_us(ts)
             RANGE BETWEEN 4999999 PRECEDING AND CURRENT ROW)
