SELECT msg_id, event_id, event_type, data, source, source_timestamp, metadata
FROM {{transformed_messages}}
