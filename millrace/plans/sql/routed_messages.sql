-- Every message with its final outcome.
SELECT * REPLACE (CASE WHEN is_duplicate THEN 'duplicate' ELSE outcome END AS outcome)
FROM {{transformed_messages}} JOIN {{dedup_ttl}} USING (msg_id)
