SELECT event_id, count(*) AS copies, count(DISTINCT content) AS contents,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       CASE WHEN contents = 1 THEN 'expired' WHEN contents = copies THEN 'changed' ELSE 'both' END AS cause
FROM {{routed_messages}}
WHERE outcome = 'success' AND event_id <> ''
GROUP BY event_id
HAVING copies > 1
