SELECT tick, count(*) FILTER (ok) AS ok_attempts, count(*) FILTER (failed) AS failed_attempts,
       ok_attempts / 300 AS ok_per_s, failed_attempts / 300 AS errors_per_s
FROM {{trailing_attempts}}
GROUP BY tick
