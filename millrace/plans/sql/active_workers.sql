WITH lifecycle AS {{lifecycle_rows}},
ticks AS (
    SELECT stream_name, tick, count(*) FILTER (delta > 0) AS starts, count(*) FILTER (delta <= 0) AS stops
    FROM lifecycle
    GROUP BY ALL
),
states AS (
    SELECT t.*, worker, last(delta > 0 ORDER BY happened_at, delta) AS active
    FROM ticks t JOIN lifecycle l ON l.stream_name = t.stream_name AND l.happened_at < t.tick
    GROUP BY ALL
)
SELECT stream_name, tick, starts, stops, count(*) FILTER (active) AS active_workers
FROM states
GROUP BY ALL
