WITH holding AS (
    SELECT worker, event_type, error_type, tick, count(*) / 300 AS errors_per_s,
           tick - to_seconds(
               15 * row_number() OVER (PARTITION BY worker, event_type, error_type ORDER BY tick)
           ) AS run
    FROM {{trailing_attempts}}
    WHERE failed
    GROUP BY worker, event_type, error_type, tick
    HAVING count(*) > 30
)
SELECT worker, event_type, error_type, tick, 'HighErrorRate' AS alert, 'warning' AS severity,
       errors_per_s,
       min(tick) OVER (PARTITION BY worker, event_type, error_type, run) AS active_since,
       CASE WHEN tick >= active_since + INTERVAL 180 SECOND THEN 'firing' ELSE 'pending' END AS state
FROM holding
