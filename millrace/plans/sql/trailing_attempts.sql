-- Each finished attempt once for each of the 20 ticks whose five minutes hold it.
SELECT *, finish_tick + to_seconds(15 * unnest(range(20))) AS tick
FROM {{ordered_attempts}}
WHERE finished_at IS NOT NULL AND (ok OR failed)
