SELECT dlq_id, original_stream, original_id, event_data, error_message, retry_count, dead_lettered_at
FROM {{queue_entries}}
WHERE live
