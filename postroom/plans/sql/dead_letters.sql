SELECT q.relay_id, parcel_seq, q.sender, q.recipient, q.id,
    CASE
        WHEN q.recipient IS NULL THEN 'no_recipient' WHEN list_contains(seen_on, q.relay_id) THEN 'not_back'
        WHEN last_seen IS NOT NULL THEN 'other_relay' ELSE 'unknown_name'
    END AS reason,
    last_seen
FROM queued_parcels q
LEFT JOIN (
    SELECT sender, list(DISTINCT relay_id) AS seen_on, max(ts) AS last_seen FROM decoded_log GROUP BY sender
) u ON u.sender = q.recipient
WHERE drain_seq IS NULL
