SELECT worker, event_type, tick, 'DLQGrowing' AS alert, 'warning' AS severity,
       count(*) AS dead_letters_1h, 'firing' AS state,
       'The dead-letter queue gained ' || count(*) || ' entries within one hour.' AS description
FROM (
    SELECT worker, event_type,
           time_bucket(INTERVAL 15 SECOND, ended_at) + to_seconds(15 * unnest(range(1, 241))) AS tick
    FROM {{ordered_attempts}}
    WHERE counted AND failed AND (permanent OR failures = 3)
)
GROUP BY worker, event_type, tick
HAVING count(*) > 10
