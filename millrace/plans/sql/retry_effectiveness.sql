WITH messages AS (
    SELECT first(coalesce(error_class, 'unknown') ORDER BY attempt_number) AS error_class,
           bool_or(ok) AS was_saved, bool_or(permanent OR failures = 3) AS was_lost,
           (epoch_us(max(delivered_at)) - epoch_us(min(delivered_at))) / 1e6 AS took_s
    FROM {{ordered_attempts}}
    WHERE counted AND failures > 0
    GROUP BY msg_id
)
SELECT error_class, count(*) AS messages, count(*) FILTER (was_saved) AS recovered,
       count(*) FILTER (was_lost) AS dead_lettered,
       count(*) FILTER (NOT was_saved AND NOT was_lost) AS unresolved,
       avg(took_s) FILTER (was_saved) AS mean_recovery_s
FROM messages
GROUP BY error_class
