WITH RECURSIVE messages AS MATERIALIZED (SELECT msg_id, seq, arrived_at, content FROM {{present_fields}}),
claims AS (
    SELECT content, min(arrived_at) AS arrived_at FROM messages GROUP BY content
    UNION ALL
    SELECT content, min(m.arrived_at)
    FROM claims c JOIN messages m USING (content)
    WHERE m.arrived_at >= c.arrived_at + INTERVAL 24 HOUR
    GROUP BY content
),
kept AS (
    SELECT content, arrived_at, first(msg_id ORDER BY seq, msg_id) AS kept_msg_id
    FROM claims JOIN messages USING (content, arrived_at)
    GROUP BY ALL
)
SELECT msg_id, msg_id <> kept_msg_id AS is_duplicate, kept_msg_id,
       k.arrived_at + INTERVAL 24 HOUR AS expires_at
FROM messages m ASOF JOIN kept k ON m.content = k.content AND m.arrived_at >= k.arrived_at
