SELECT q.relay_id, parcel_seq, q.recipient, q.id, min(f.seq) AS alert_seq, arg_min(f.ts, f.seq) AS alert_ts
FROM queued_parcels q
JOIN decoded_log f ON f.relay_id = q.relay_id AND f.seq > parcel_seq AND f.us > q.us + 600000000
WHERE q.recipient IS NOT NULL
GROUP BY q.relay_id, parcel_seq, q.recipient, q.id, drain_seq
HAVING drain_seq IS NULL OR drain_seq >= alert_seq
