SELECT msg_id, stream_name, arrived_at, arrived_at + INTERVAL 300 SECOND AS deadline
FROM {{present_fields}} m
WHERE NOT EXISTS (
    FROM {{ordered_attempts}} a
    WHERE a.msg_id = m.msg_id AND ok
        AND finished_at BETWEEN arrived_at AND arrived_at + INTERVAL 300 SECOND
)
