SELECT stream_name, date_trunc('hour', dead_lettered_at) AS hour_start, count(*) AS entries,
       CASE WHEN entries < 5 THEN 'monitor' WHEN entries <= 20 THEN 'investigate' ELSE 'incident' END AS grade
FROM {{queue_entries}}
GROUP BY stream_name, hour_start
