WITH steps AS (
    SELECT worker, event_type, error_type, tick, le, sum(step) AS increase
    FROM (SELECT *, first_tick + to_seconds(15 * unnest(range(20))) AS tick FROM {{stepped_samples}})
    WHERE metric = 'event_processing_latency_seconds_bucket'
    GROUP BY ALL
),
bounds AS (
    SELECT worker, event_type, error_type, tick, increase AS observations,
           unnest(['0.001', '0.005', '0.01', '0.05', '0.1', '0.5', '1.0', '5.0', '10.0', '+Inf']) AS le
    FROM steps
    WHERE steps.le = '+Inf' AND increase > 0
),
buckets AS (
    SELECT *, le::DOUBLE AS upper_s, coalesce(increase, 0) AS reached,
           lag(le::DOUBLE, 1, 0) OVER rising AS lower_s,
           lag(coalesce(increase, 0), 1, 0) OVER rising AS below
    FROM bounds LEFT JOIN steps USING (worker, event_type, error_type, tick, le)
    WINDOW rising AS (PARTITION BY worker, event_type, error_type, tick ORDER BY le::DOUBLE)
)
SELECT worker, event_type, error_type, tick, observations,
       first(
           CASE WHEN le = '+Inf' THEN 10
                ELSE lower_s + (upper_s - lower_s) * (0.95 * observations - below) / (reached - below)
           END ORDER BY upper_s
       ) AS p95_s
FROM buckets
WHERE reached >= 0.95 * observations
GROUP BY ALL
