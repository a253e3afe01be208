WITH sent AS (
    SELECT coalesce(source, '') AS source, arrived_at::DATE AS sent_on, map_keys(fields) AS names
    FROM {{transformed_messages}}
),
used AS (
    SELECT source, sent_on, field_name, count(*) AS messages
    FROM (SELECT source, sent_on, unnest(names) AS field_name FROM sent)
    GROUP BY ALL
),
steps AS (
    SELECT source, sent_on AS arrival_day,
           lag(sent_on) OVER (PARTITION BY source ORDER BY sent_on) AS previous_day
    FROM (SELECT DISTINCT source, sent_on FROM sent)
    QUALIFY previous_day IS NOT NULL
)
SELECT source, arrival_day, field_name, previous_day,
       CASE WHEN sent_on = arrival_day THEN 'added' ELSE 'removed' END AS drift, messages
FROM steps JOIN used USING (source)
WHERE sent_on IN (arrival_day, previous_day)
QUALIFY count(*) OVER (PARTITION BY source, arrival_day, field_name) = 1
