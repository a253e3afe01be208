SELECT msg_id, stream_name, failed_attempts AS failures,
       last_ended_at + to_seconds(2 * failed_attempts) AS next_attempt_at,
       (now_us - epoch_us(next_attempt_at)) / 1e6 AS overdue_s,
       to_json(fields)::VARCHAR AS fields_json
FROM (SELECT *, epoch_us(max(last_delivered_at) OVER ()) AS now_us FROM {{attempt_histories}})
JOIN {{present_fields}} USING (msg_id)
WHERE last_failed AND NOT finished AND overdue_s >= 0
