SELECT msg_id, failures,
       CASE WHEN ok THEN 'recovered'
            WHEN permanent OR failures = 3 THEN 'dead_lettered'
            ELSE 'waiting'
       END AS state,
       ended_at AS changed_at,
       CASE WHEN state = 'waiting' THEN ended_at + to_seconds(2 * failures) END AS next_attempt_at
FROM {{ordered_attempts}}
WHERE counted AND failures > 0
QUALIFY attempt_number = max(attempt_number) OVER (PARTITION BY msg_id)
