-- Each finite sample once, with the step from the sample before it.
SELECT *, time_bucket(INTERVAL 15 SECOND, scraped_at) + INTERVAL 15 SECOND AS first_tick,
       lag(sample_value) OVER (
           PARTITION BY metric, worker, event_type, error_type, le ORDER BY scraped_at
       ) AS previous,
       CASE WHEN sample_value < previous THEN sample_value ELSE sample_value - previous END AS step
FROM (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(scraped_at)) AS scraped_at)
    FROM metric_samples
    WHERE isfinite(sample_value)
)
