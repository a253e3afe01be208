-- Each dead letter with its stream, the pattern of its error, and whether it is still waiting.
SELECT * REPLACE (make_timestamp(epoch_us(dead_lettered_at)) AS dead_lettered_at),
       coalesce(original_stream, 'events') AS stream_name,
       regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1), '[0-9]+', '#', 'g') AS error_pattern,
       dlq_id NOT IN (SELECT dlq_id FROM dlq_replays) AS live
FROM dead_letters
