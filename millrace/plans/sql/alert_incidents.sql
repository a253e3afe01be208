WITH firing AS MATERIALIZED (FROM {{evaluate_alert_rules}} WHERE state = 'firing'),
openings AS (
    SELECT worker, tick AS started_at
    FROM (SELECT DISTINCT worker, tick FROM firing)
    QUALIFY (lag(tick) OVER (PARTITION BY worker ORDER BY tick) >= tick - INTERVAL 300 SECOND) IS NOT TRUE
)
SELECT f.worker, started_at, max(tick) AS ended_at,
       string_agg(DISTINCT alert, ',' ORDER BY alert) AS alerts,
       CASE WHEN bool_or(severity = 'critical') THEN 'critical' ELSE 'warning' END AS severity,
       min(tick + to_minutes(CASE WHEN severity = 'critical' THEN 15 ELSE 60 END)) AS respond_by
FROM firing f ASOF JOIN openings o ON f.worker = o.worker AND f.tick >= o.started_at
GROUP BY f.worker, started_at
