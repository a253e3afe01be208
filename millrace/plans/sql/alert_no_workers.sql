WITH staffing AS MATERIALIZED {{active_workers}},
idle AS (
    SELECT s.stream_name, s.tick, coalesce(
        (
            SELECT min(later.tick) - INTERVAL 15 SECOND FROM staffing later
            WHERE later.stream_name = s.stream_name AND later.tick > s.tick AND later.active_workers > 0
        ),
        (SELECT max(tick) FROM staffing)
    ) AS last_tick
    FROM staffing s
    WHERE active_workers = 0
),
outages AS (SELECT stream_name, min(tick) AS active_since, last_tick FROM idle GROUP BY ALL)
SELECT stream_name, active_since, last_tick,
       CASE WHEN active_since + INTERVAL 60 SECOND <= last_tick THEN active_since + INTERVAL 60 SECOND
       END AS firing_since,
       'NoActiveWorkers' AS alert, 'critical' AS severity,
       CASE WHEN firing_since IS NULL THEN 'pending' ELSE 'firing' END AS state,
       (
           SELECT count(*) FROM {{present_fields}} m
           WHERE m.stream_name = o.stream_name
               AND arrived_at >= active_since AND arrived_at < last_tick + INTERVAL 15 SECOND
       ) AS messages_arrived
FROM outages o
