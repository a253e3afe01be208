WITH histories AS {{attempt_histories}},
followed AS (
    SELECT msg_id, attempts, count(attempts) OVER (
        PARTITION BY stream_name ORDER BY arrived_at DESC, seq DESC, msg_id DESC
    ) AS taken_from_here
    FROM stream_messages LEFT JOIN histories USING (msg_id)
),
findings AS (
    SELECT msg_id, 'skipped' AS finding FROM followed WHERE attempts IS NULL AND taken_from_here > 0
    UNION ALL SELECT msg_id, 'acknowledged_repeatedly' FROM histories WHERE ok_attempts >= 2
    UNION ALL SELECT msg_id, 'retried_past_limit' FROM histories WHERE failed_attempts > 3
    UNION ALL SELECT msg_id, 'unknown_message' FROM histories ANTI JOIN stream_messages USING (msg_id)
)
SELECT msg_id, finding, coalesce(attempts, 0) AS attempts, coalesce(ok_attempts, 0) AS ok_attempts,
       coalesce(failed_attempts, 0) AS failed_attempts
FROM findings LEFT JOIN histories USING (msg_id)
