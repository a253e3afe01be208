SELECT event_type, events, sorted[(events * 50 + 99) // 100] AS p50_size,
       sorted[(events * 99 + 99) // 100] AS p99_size, sorted[events] AS max_size
FROM (
    SELECT event_type, count(*) AS events, list_sort(list(length(data))) AS sorted
    FROM {{routed_messages}}
    WHERE outcome = 'success' AND data IS NOT NULL
    GROUP BY event_type
)
