SELECT stream_name, count(*) FILTER (live) AS live_entries, count(*) FILTER (NOT live) AS replayed_entries,
       min(dead_lettered_at) FILTER (live) AS oldest_live_at
FROM {{queue_entries}}
GROUP BY stream_name
