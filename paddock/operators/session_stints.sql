-- Stints: runs of a session's instants without a pause of more than ten seconds.
WITH instants AS (
    SELECT session_id, ts, count(*) AS readings FROM sensor_readings GROUP BY session_id, ts
),
flagged AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                     OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 10000000 THEN 1 ELSE 0 END AS starts
    FROM instants
    WINDOW w AS (PARTITION BY session_id ORDER BY ts)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY session_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS stint
    FROM flagged
)
SELECT session_id, CAST(stint AS INTEGER) AS stint, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS samples, CAST(sum(readings) AS BIGINT) AS readings
FROM numbered
GROUP BY session_id, stint
