-- Each attempt once, with its labels and what had happened to its message up to it.
WITH attempts AS (
    SELECT DISTINCT * REPLACE (
               make_timestamp(epoch_us(delivered_at)) AS delivered_at,
               make_timestamp(epoch_us(finished_at)) AS finished_at
           ),
           status IS NOT DISTINCT FROM 'ok' AS ok,
           status IS NOT DISTINCT FROM 'failed' AS failed,
           failed AND error_class IS NOT DISTINCT FROM 'TransformationError' AS permanent
    FROM delivery_attempts
)
SELECT *,
       coalesce(raw_event_type, 'unknown') AS event_type,
       CASE WHEN permanent THEN 'transformation_error' ELSE 'processing_error' END AS error_type,
       coalesce(finished_at, delivered_at) AS ended_at,
       time_bucket(INTERVAL 15 SECOND, finished_at) + INTERVAL 15 SECOND AS finish_tick,
       coalesce(ok AND isfinite(latency_s) AND latency_s >= 0, false) AS timed,
       row_number() OVER history AS attempt_number,
       count(*) FILTER (failed) OVER history AS failures,
       (ok OR failed)
           AND count(*) FILTER (ok OR permanent) OVER earlier = 0
           AND count(*) FILTER (failed) OVER earlier < 3 AS counted
FROM attempts
WINDOW history AS (PARTITION BY msg_id ORDER BY delivered_at, attempt_id),
       earlier AS (
           PARTITION BY msg_id ORDER BY delivered_at, attempt_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )
