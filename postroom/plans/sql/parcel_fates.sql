SELECT p.*, p.seq AS parcel_seq, q.drain_seq, q.drain_ts, q.drain_conn_id, q.drain_client_id, q.wait_us,
    CASE
        WHEN q.parcel_seq IS NULL THEN 'live'
        WHEN e.at_seq IS NOT NULL THEN 'evicted'
        WHEN q.drain_seq IS NOT NULL THEN 'drained'
        ELSE 'pending'
    END AS status,
    CASE WHEN q.parcel_seq IS NULL THEN p.seq ELSE coalesce(e.at_seq, q.drain_seq) END AS end_seq
FROM decoded_log p
LEFT JOIN queued_parcels q ON q.relay_id = p.relay_id AND q.parcel_seq = p.seq
LEFT JOIN (
    SELECT relay_id, parcel_seq, min(at_seq) AS at_seq FROM buffer_ranks WHERE place > 100 GROUP BY ALL
) e ON e.relay_id = p.relay_id AND e.parcel_seq = p.seq
WHERE p.is_parcel
