SELECT error_pattern, count(*) AS entries, count(DISTINCT stream_name) AS streams,
       min(dead_lettered_at) AS first_at, max(dead_lettered_at) AS last_at,
       first(dlq_id ORDER BY dead_lettered_at, dlq_id) AS oldest_dlq_id,
       count(*) / sum(count(*)) OVER () AS queue_share
FROM {{queue_entries}}
WHERE live
GROUP BY error_pattern
