WITH holding AS (
    SELECT worker, event_type, tick, count(*) AS n, count(*) FILTER (latency_s <= 5) AS within_5,
           count(*) FILTER (latency_s <= 10) AS within_10,
           tick - to_seconds(15 * row_number() OVER (PARTITION BY worker, event_type ORDER BY tick)) AS run
    FROM {{trailing_attempts}}
    WHERE timed
    GROUP BY worker, event_type, tick
    HAVING within_5 < 0.95 * n
)
SELECT worker, event_type, tick, 'HighProcessingLatency' AS alert, 'warning' AS severity,
       n AS observations,
       CASE WHEN within_10 < 0.95 * n THEN 10
            ELSE 5 + 5 * (0.95 * n - within_5)::DOUBLE / (within_10 - within_5)
       END AS p95_s,
       min(tick) OVER (PARTITION BY worker, event_type, run) AS active_since,
       CASE WHEN tick >= active_since + INTERVAL 300 SECOND THEN 'firing' ELSE 'pending' END AS state
FROM holding
