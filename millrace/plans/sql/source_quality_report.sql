SELECT coalesce(source, '') AS source, count(*) AS messages,
       count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (outcome = 'duplicate') AS duplicates,
       count(*) FILTER (outcome = 'filtered') AS filtered,
       count(*) FILTER (outcome = 'dead_lettered') AS dead_lettered,
       successes / count(*) AS success_share,
       count(*) FILTER (coalesce(event_id, '') = '') AS without_id,
       count(*) FILTER (greatest(
           list_unique([fields['eventId'], fields['event_id'], fields['id']]),
           list_unique([fields['eventType'], fields['event_type'], fields['type']]),
           list_unique([fields['body'], fields['data'], fields['payload']]),
           list_unique([fields['origin'], fields['source']]),
           list_unique([fields['created_at'], fields['timestamp'], fields['ts']])
       ) > 1) AS alias_conflicts
FROM {{routed_messages}}
GROUP BY 1
