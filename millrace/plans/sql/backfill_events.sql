SELECT msg_id, stream_name, arrived_at, raw_event_type, outcome,
       CASE WHEN outcome = 'dead_lettered' THEN 'transformation_error' END AS error_type
FROM {{routed_messages}}
