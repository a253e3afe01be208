WITH waits AS (
    SELECT stream_name, priority, count(*) AS messages,
           list_sort(list(greatest(epoch_us(first_delivered_at) - epoch_us(arrived_at), 0) / 1e6)) AS sorted
    FROM {{transformed_messages}} JOIN {{attempt_histories}} USING (msg_id)
    GROUP BY ALL
)
SELECT stream_name, priority, messages,
       sorted[(messages * 50 + 99) // 100] AS p50_s,
       sorted[(messages * 95 + 99) // 100] AS p95_s,
       sorted[(messages * 99 + 99) // 100] AS p99_s,
       sorted[messages] AS max_s
FROM waits
