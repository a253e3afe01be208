-- Messages with their non-null fields in key order, and their content as JSON text.
SELECT msg_id, seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, stream_name,
       map_from_entries(entries) AS fields,
       to_json(list_filter(entries, lambda e: e.key NOT IN ('timestamp', 'retry_count')))::VARCHAR
           AS content
FROM (
    SELECT *, list_sort(list_filter(map_entries(msg_fields), lambda e: e.value IS NOT NULL)) AS entries
    FROM stream_messages
)
