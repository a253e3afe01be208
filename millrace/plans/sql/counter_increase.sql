SELECT metric, worker, event_type, error_type, tick, sum(step) AS increase_1h,
       sum(step) FILTER (scraped_at >= tick - INTERVAL 300 SECOND) / 300 AS rate_5m
FROM (
    SELECT *, first_tick + to_seconds(15 * unnest(range(240))) AS tick
    FROM {{stepped_samples}}
    WHERE ends_with(metric, '_total') AND le = '' AND step IS NOT NULL
)
GROUP BY ALL
