WITH replays AS (
    SELECT DISTINCT dlq_id, new_id,
           CASE WHEN new_id IN (SELECT original_id FROM dead_letters) THEN 'failed_again'
                WHEN new_id IN (SELECT msg_id FROM delivery_attempts WHERE status = 'ok') THEN 'acknowledged'
           END AS fate
    FROM dlq_replays
)
SELECT error_pattern, count(*) AS replays, count(*) FILTER (fate = 'acknowledged') AS acknowledged,
       count(*) FILTER (fate = 'failed_again') AS failed_again, count(*) FILTER (fate IS NULL) AS unresolved
FROM replays JOIN {{queue_entries}} USING (dlq_id)
GROUP BY error_pattern
