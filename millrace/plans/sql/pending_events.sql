SELECT msg_id, stream_name, arrived_at,
       CASE WHEN h.attempts IS NULL THEN 'undelivered'
            WHEN last_failed THEN 'awaiting_retry'
            ELSE 'in_flight'
       END AS state,
       coalesce(h.attempts, 0) AS attempts, last_delivered_at
FROM {{present_fields}} LEFT JOIN {{attempt_histories}} h USING (msg_id)
WHERE finished IS NOT TRUE
