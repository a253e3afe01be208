-- Each start and stop once, with the first tick that sees it.
SELECT *, time_bucket(INTERVAL 15 SECOND, happened_at) + INTERVAL 15 SECOND AS tick
FROM (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(happened_at)) AS happened_at) FROM worker_events
)
