SELECT stream_name, count(*) FILTER (all_finished) AS archived,
       count(*) FILTER (NOT all_finished) AS kept,
       count(*) FILTER (finished IS NOT TRUE) AS unfinished,
       first(msg_id ORDER BY arrived_at, seq, msg_id) FILTER (NOT all_finished) AS first_kept_id
FROM (
    SELECT *, bool_and(finished IS TRUE) OVER (
        PARTITION BY stream_name ORDER BY arrived_at, seq, msg_id
    ) AS all_finished
    FROM stream_messages LEFT JOIN {{attempt_histories}} USING (msg_id)
)
GROUP BY stream_name
