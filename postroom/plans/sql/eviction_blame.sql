SELECT e.relay_id, coalesce(c.sender, '') AS sender, count(*) AS evictions,
    count(*) FILTER (coalesce(e.sender, '') <> coalesce(c.sender, '')) AS of_others,
    count(e.drain_seq) AS missed, count(DISTINCT e.recipient) AS recipients_hit
FROM parcel_fates e
JOIN decoded_log c ON c.relay_id = e.relay_id AND c.seq = e.end_seq
WHERE status = 'evicted'
GROUP BY ALL
