SELECT id, first(sender ORDER BY ts, relay_id, seq) AS sender,
    first(recipient ORDER BY ts, relay_id, seq) AS recipient, min(ts) AS sent_at,
    count(*) AS copies, count(DISTINCT relay_id) AS relay_count,
    CASE
        WHEN bool_or(status IN ('live', 'drained')) THEN 'delivered' WHEN bool_or(status = 'pending') THEN 'pending'
        ELSE 'lost'
    END AS fate,
    min(CASE status WHEN 'live' THEN ts WHEN 'drained' THEN drain_ts END) AS delivered_at
FROM parcel_fates
WHERE id IS NOT NULL
GROUP BY id
