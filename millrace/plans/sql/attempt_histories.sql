-- One row for each message that has attempts.
SELECT msg_id, count(*) AS attempts, count(*) FILTER (ok) AS ok_attempts,
       count(*) FILTER (failed) AS failed_attempts,
       bool_or(ok OR permanent OR failures >= 3) AS finished,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       arg_max(failed, attempt_number) AS last_failed, arg_max(ended_at, attempt_number) AS last_ended_at
FROM {{ordered_attempts}}
GROUP BY msg_id
