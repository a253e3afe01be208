WITH changes AS (SELECT tick, sum(arrived - finished) AS change FROM {{backlog_size}} GROUP BY tick),
grid AS (SELECT unnest(generate_series(min(tick), max(tick), INTERVAL 15 SECOND)) AS tick FROM changes),
levels AS (
    SELECT tick, sum(change) OVER (ORDER BY tick) AS backlog, unnest([
        {alert: 'EventBacklogHigh', severity: 'warning', threshold: 1000, hold_s: 300},
        {alert: 'EventBacklogCritical', severity: 'critical', threshold: 5000, hold_s: 120}
    ], recursive := true)
    FROM grid LEFT JOIN changes USING (tick)
),
runs AS (
    SELECT *, backlog > threshold AS holds,
           tick - to_seconds(15 * row_number() OVER (PARTITION BY alert, holds ORDER BY tick)) AS run
    FROM levels
),
states AS (
    SELECT *,
           CASE WHEN NOT holds THEN 'inactive'
                WHEN tick >= min(tick) OVER (PARTITION BY alert, holds, run) + to_seconds(hold_s)
                    THEN 'firing'
                ELSE 'pending'
           END AS state
    FROM runs
)
SELECT alert, min(tick) AS first_tick, max(tick) AS last_tick, severity, state,
       max(backlog)::BIGINT AS peak_backlog
FROM states
GROUP BY alert, severity, run, state
