SELECT stream_name, delivery_day, count(*) AS workers, sum(taken)::BIGINT AS attempts,
       first(worker ORDER BY taken DESC, worker) AS busiest_worker, max(taken) / avg(taken) AS imbalance
FROM (
    SELECT stream_name, delivered_at::DATE AS delivery_day, worker, count(*) AS taken
    FROM {{ordered_attempts}}
    GROUP BY ALL
)
GROUP BY ALL
