WITH steps AS (
    SELECT *,
           unnest(generate_series(first_tick, scraped_at + to_seconds(range_s), INTERVAL 15 SECOND)) AS tick
    FROM {{stepped_samples}} JOIN alert_rules USING (metric)
    WHERE reading IN ('rate', 'increase') AND range_s > 0 AND step IS NOT NULL
),
readings AS (
    SELECT rule_name, worker, event_type, error_type, le, tick, sample_value AS amount
    FROM {{sample_metrics}} JOIN alert_rules USING (metric)
    WHERE reading = 'level'
    UNION ALL
    SELECT rule_name, worker, event_type, error_type, le, tick,
           sum(step) / any_value(CASE WHEN reading = 'rate' THEN range_s ELSE 1 END)
    FROM steps
    GROUP BY ALL
),
holding AS (
    SELECT *, tick - to_seconds(
        15 * row_number() OVER (PARTITION BY rule_name, worker, event_type, error_type, le ORDER BY tick)
    ) AS run
    FROM readings JOIN alert_rules USING (rule_name)
    WHERE CASE comparison WHEN '>' THEN amount > threshold
                          WHEN '<' THEN amount < threshold
                          WHEN '==' THEN amount = threshold END
),
runs AS (
    SELECT *,
           min(tick) OVER (PARTITION BY rule_name, worker, event_type, error_type, le, run) AS active_since
    FROM holding
)
SELECT rule_name, worker, event_type, error_type, le, active_since, max(tick) AS last_tick,
       min(tick) FILTER (tick >= active_since + to_seconds(coalesce(hold_s, 0))) AS firing_since,
       max(amount) AS peak_value, severity
FROM runs
GROUP BY ALL
