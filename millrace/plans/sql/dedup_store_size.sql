WITH changes AS (
    SELECT unnest([expires_at - INTERVAL 24 HOUR, expires_at]) AS changed_at, unnest([1, -1]) AS change
    FROM {{dedup_ttl}}
    WHERE NOT is_duplicate
)
SELECT date_trunc('hour', changed_at) AS hour_start,
       count(*) FILTER (change = 1) AS claimed,
       count(*) FILTER (change = -1) AS expired,
       (sum(sum(change)) OVER (ORDER BY hour_start))::BIGINT AS live_at_end
FROM changes
GROUP BY hour_start
