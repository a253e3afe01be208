WITH instants AS (
    SELECT worker, stream_name, happened_at, bool_or(delta > 0) AS starts, bool_or(delta <= 0) AS stops
    FROM {{lifecycle_rows}}
    GROUP BY ALL
),
runs AS (
    SELECT worker, stream_name, happened_at AS started_at, lead(happened_at) OVER life AS ended_at,
           CASE lead(stops) OVER life WHEN true THEN 'stopped' WHEN false THEN 'crashed' ELSE 'running'
           END AS ending
    FROM instants
    WINDOW life AS (PARTITION BY worker, stream_name ORDER BY happened_at)
    QUALIFY starts
)
SELECT r.*, count(attempt_id) AS attempts, count(*) FILTER (failed) AS failures,
       count(attempt_id) FILTER (status IS NULL) AS unfinished
FROM runs r
LEFT JOIN {{ordered_attempts}} a
    ON a.worker = r.worker AND a.stream_name = r.stream_name
    AND delivered_at >= started_at AND delivered_at < coalesce(r.ended_at, 'infinity')
GROUP BY ALL
