SELECT event_type, le, count(*) FILTER (latency_s <= le::DOUBLE) AS cumulative_count,
       count(*) AS observations, sum(latency_s) AS sum_s
FROM {{bucketed_latencies}}
GROUP BY ALL
