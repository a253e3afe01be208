SELECT stream_name, date_trunc('hour', arrived_at) AS hour_start, outcome, count(*) AS messages
FROM {{routed_messages}}
GROUP BY ALL
