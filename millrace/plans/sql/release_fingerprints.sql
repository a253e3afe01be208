SELECT fingerprint, make_timestamp(epoch_us(claimed_at)) AS claimed_at,
       make_timestamp(epoch_us(expires_at)) AS expires_at
FROM fingerprint_claims c
WHERE NOT EXISTS (
    FROM fingerprint_releases r WHERE r.fingerprint = c.fingerprint AND r.released_at >= c.claimed_at
)
