SELECT metric, worker, event_type, error_type, le, tick,
       arg_max(sample_value, scraped_at) AS sample_value, max(scraped_at) AS scraped_at
FROM (SELECT *, first_tick + to_seconds(15 * unnest(range(20))) AS tick FROM {{stepped_samples}})
GROUP BY ALL
