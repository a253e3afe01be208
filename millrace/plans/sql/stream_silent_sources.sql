WITH arrivals AS (SELECT DISTINCT source, arrived_at FROM {{transformed_messages}})
SELECT source, arrived_at AS silent_since,
       lead(arrived_at) OVER (PARTITION BY source ORDER BY arrived_at) AS resumed_at
FROM arrivals
WHERE source <> ''
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM arrivals)) > arrived_at + INTERVAL 1 HOUR
