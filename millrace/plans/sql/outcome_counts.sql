SELECT *,
       (sum(successes) OVER (PARTITION BY raw_event_type ORDER BY hour_start))::BIGINT AS processed_total
FROM (
    SELECT raw_event_type, date_trunc('hour', arrived_at) AS hour_start,
           count(*) FILTER (outcome = 'success') AS successes,
           count(*) FILTER (outcome = 'duplicate') AS duplicates,
           count(*) FILTER (outcome = 'filtered') AS filtered,
           count(*) FILTER (outcome = 'dead_lettered') AS dead_lettered
    FROM {{routed_messages}}
    GROUP BY ALL
)
