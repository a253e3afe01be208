WITH finishes AS (
    SELECT msg_id, least(
        min(finished_at) FILTER (ok OR permanent), list_sort(list(finished_at) FILTER (failed))[3]
    ) AS finished_at
    FROM {{ordered_attempts}}
    WHERE finished_at IS NOT NULL
    GROUP BY msg_id
),
messages AS {{present_fields}},
changes AS (
    SELECT stream_name, arrived_at AS changed_at, 1 AS change FROM messages
    UNION ALL
    SELECT stream_name, greatest(arrived_at, finished_at), -1
    FROM messages JOIN finishes USING (msg_id)
    WHERE finished_at IS NOT NULL
),
flows AS (
    SELECT stream_name, time_bucket(INTERVAL 15 SECOND, changed_at) + INTERVAL 15 SECOND AS tick,
           count(*) FILTER (change = 1) AS arrived, count(*) FILTER (change = -1) AS finished
    FROM changes
    GROUP BY ALL
)
SELECT *, (sum(arrived) OVER so_far)::BIGINT AS stream_length,
       (sum(arrived - finished) OVER so_far)::BIGINT AS backlog
FROM flows
WINDOW so_far AS (PARTITION BY stream_name ORDER BY tick)
