SELECT worker, finish_tick AS tick, count(*) FILTER (ok) AS ok_attempts,
       count(*) FILTER (failed) AS failed_attempts, count(*) FILTER (timed) AS observations,
       coalesce(sum(latency_s) FILTER (timed), 0) AS latency_sum_s
FROM {{ordered_attempts}}
WHERE finished_at IS NOT NULL AND (ok OR failed)
GROUP BY ALL
