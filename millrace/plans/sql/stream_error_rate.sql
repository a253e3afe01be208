SELECT stream_name, error_type, tick, count(*) AS errors, count(*) / 300 AS errors_per_s
FROM {{trailing_attempts}}
WHERE failed
GROUP BY ALL
