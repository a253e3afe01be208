SELECT metric, worker, event_type, error_type, le, date_trunc('hour', scraped_at) AS hour_start,
       count(*) AS samples, min(sample_value) AS min_value, max(sample_value) AS max_value,
       arg_max(sample_value, scraped_at) AS latest_value,
       sum(coalesce(step, 0)) FILTER (is_counter) AS increase,
       (sum(coalesce(sample_value < previous, false)::INT) FILTER (is_counter))::BIGINT AS resets
FROM (
    SELECT *, regexp_matches(metric, '_(total|bucket|sum|count)$') AS is_counter
    FROM {{stepped_samples}}
)
GROUP BY ALL
