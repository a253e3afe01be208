SELECT attempt_id, msg_id, failures AS failure_number, error_type,
       CASE WHEN permanent OR failures = 3 THEN 'dead_letter' ELSE 'retry' END AS decision,
       ended_at AS failed_at,
       CASE WHEN decision = 'retry' THEN least(2 ** failures, 30)::BIGINT END AS backoff_s,
       ended_at + to_seconds(backoff_s) AS next_attempt_at
FROM {{ordered_attempts}}
WHERE counted AND failed
