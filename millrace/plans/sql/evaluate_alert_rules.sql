WITH levels AS (FROM {{sample_metrics}} WHERE le = ''),
counters AS {{counter_increase}},
holding AS (
    SELECT 'EventBacklogHigh' AS alert, worker, event_type, error_type, tick, 'warning' AS severity,
           sample_value AS alert_value, 300 AS hold_s
    FROM levels WHERE metric = 'event_backlog_size' AND sample_value > 1000
    UNION ALL
    SELECT 'EventBacklogCritical', worker, event_type, error_type, tick, 'critical', sample_value, 120
    FROM levels WHERE metric = 'event_backlog_size' AND sample_value > 5000
    UNION ALL
    SELECT 'NoActiveWorkers', worker, event_type, error_type, tick, 'critical', sample_value, 60
    FROM levels WHERE metric = 'active_workers' AND sample_value = 0
    UNION ALL
    SELECT 'HighErrorRate', worker, event_type, error_type, tick, 'warning', rate_5m, 180
    FROM counters WHERE metric = 'events_errors_total' AND rate_5m > 0.1
    UNION ALL
    SELECT 'DLQGrowing', worker, event_type, error_type, tick, 'warning', increase_1h, 0
    FROM counters WHERE metric = 'events_dead_lettered_total' AND increase_1h > 10
    UNION ALL
    SELECT 'HighProcessingLatency', worker, event_type, error_type, tick, 'warning', p95_s, 300
    FROM {{histogram_p95}} WHERE p95_s > 5
),
runs AS (
    SELECT *, tick - to_seconds(
        15 * row_number() OVER (PARTITION BY alert, worker, event_type, error_type ORDER BY tick)
    ) AS run
    FROM holding
)
SELECT * EXCLUDE (hold_s, run),
       min(tick) OVER (PARTITION BY alert, worker, event_type, error_type, run) AS active_since,
       CASE WHEN tick >= active_since + to_seconds(hold_s) THEN 'firing' ELSE 'pending' END AS state
FROM runs
