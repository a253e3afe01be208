-- Every message with all that can be said about it by itself.
WITH normalized AS (
    SELECT *,
           coalesce(fields['eventId'], fields['event_id'], fields['id']) AS event_id,
           coalesce(fields['eventType'], fields['event_type'], fields['type']) AS raw_type,
           regexp_replace(regexp_replace(raw_type, '([A-Z])([A-Z][a-z])', '\1_\2', 'g'),
                          '([a-z\p{Nd}])([A-Z])', '\1_\2', 'g') AS divided_type,
           -- Unicode gives a sigma that ends a word its own small form, which lower() does not know.
           translate(lower(regexp_replace(divided_type, '(\p{L})Σ($|\P{L})', '\1ς\2', 'g')), '- ', '__')
               AS event_type,
           coalesce(fields['body'], fields['data'], fields['payload']) AS data,
           coalesce(fields['origin'], fields['source']) AS source,
           coalesce(fields['created_at'], fields['timestamp'], fields['ts']) AS source_timestamp,
           coalesce(fields['event_type'], fields['type'], 'unknown') AS raw_event_type,
           nullif(to_json(map_from_entries(list_filter(map_entries(fields), lambda e: e.key NOT IN (
               'eventId', 'event_id', 'id', 'eventType', 'event_type', 'type', 'body', 'data',
               'payload', 'origin', 'source', 'created_at', 'timestamp', 'ts'
           ))))::VARCHAR, '{}') AS metadata
    FROM {{present_fields}}
)
SELECT *,
       CASE WHEN event_type IN ('heartbeat', 'ping', 'health_check', 'test_event') THEN 'noise'
            WHEN concat(event_type, data) = '' THEN 'empty'
            WHEN event_type IS NULL THEN 'Transformed event missing required fields: [''event_type'']'
       END AS reason,
       CASE WHEN reason IS NULL THEN 'success'
            WHEN reason IN ('noise', 'empty') THEN 'filtered'
            ELSE 'dead_lettered'
       END AS outcome,
       CASE WHEN event_type ^@ 'user' THEN 'user_activity'
            WHEN event_type ^@ 'order' OR event_type ^@ 'payment' THEN 'commerce'
            WHEN event_type ^@ 'system' THEN 'infrastructure'
            WHEN event_type ^@ 'alert' OR event_type ^@ 'error' THEN 'monitoring'
            WHEN event_type ^@ 'log' THEN 'observability'
            ELSE 'general'
       END AS category,
       CASE WHEN regexp_matches(event_type, '^(error|alert|payment_failed|system_critical)') THEN 'high'
            WHEN regexp_matches(event_type, '^(log|analytics|user_pageview)') THEN 'low'
            ELSE 'normal'
       END AS priority
FROM normalized
