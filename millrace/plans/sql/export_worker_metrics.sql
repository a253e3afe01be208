WITH routed AS MATERIALIZED {{backfill_events}},
buckets AS (
    SELECT event_type, le, count(*) FILTER (latency_s <= le::DOUBLE) AS cumulative_count,
           sum(latency_s) AS sum_s
    FROM {{bucketed_latencies}} JOIN routed USING (msg_id)
    WHERE outcome = 'success'
    GROUP BY ALL
),
workers AS (
    SELECT last(delta ORDER BY happened_at, delta) AS delta FROM worker_events GROUP BY worker, stream_name
)
SELECT 'events_processed_total' AS metric, raw_event_type AS event_type, '' AS error_type, '' AS le,
       count(*)::DOUBLE AS metric_value
FROM routed WHERE outcome = 'success' GROUP BY raw_event_type
UNION ALL
SELECT 'events_dead_lettered_total', raw_event_type, '', '', count(*)
FROM routed WHERE outcome = 'dead_lettered' GROUP BY raw_event_type
UNION ALL
SELECT 'events_deduplicated_total', '', '', '', count(*) FROM routed WHERE outcome = 'duplicate'
UNION ALL
SELECT 'events_errors_total', event_type, error_type, '', sum(errors)
FROM {{error_counts}} GROUP BY event_type, error_type
UNION ALL
SELECT 'event_processing_latency_seconds_bucket', event_type, '', le, cumulative_count FROM buckets
UNION ALL
SELECT 'event_processing_latency_seconds_count', event_type, '', '', cumulative_count
FROM buckets WHERE le = '+Inf'
UNION ALL
SELECT 'event_processing_latency_seconds_sum', event_type, '', '', sum_s FROM buckets WHERE le = '+Inf'
UNION ALL
SELECT 'event_backlog_size', '', '', '', count(*) FROM {{pending_events}}
UNION ALL
SELECT 'active_workers', '', '', '', count(*) FROM workers WHERE delta > 0
