-- Each timed success once for each bucket of the histogram.
SELECT msg_id, event_type, latency_s,
       unnest(['0.001', '0.005', '0.01', '0.05', '0.1', '0.5', '1.0', '5.0', '10.0', '+Inf']) AS le
FROM {{ordered_attempts}}
WHERE timed
