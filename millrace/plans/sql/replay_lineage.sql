WITH RECURSIVE links AS (
    SELECT DISTINCT child.dlq_id, parent.dlq_id AS parent_id
    FROM dead_letters child
    JOIN dlq_replays r ON r.new_id = child.original_id
    JOIN dead_letters parent ON parent.dlq_id = r.dlq_id
    WHERE parent.dead_lettered_at < child.dead_lettered_at
),
traced AS (
    SELECT dlq_id, dlq_id AS root_dlq_id, 0::BIGINT AS depth FROM dead_letters ANTI JOIN links USING (dlq_id)
    UNION ALL
    SELECT l.dlq_id, root_dlq_id, depth + 1 FROM traced t JOIN links l ON l.parent_id = t.dlq_id
)
SELECT *, count(*) OVER (PARTITION BY root_dlq_id) AS family_size FROM traced
