SELECT p.relay_id, p.seq AS parcel_seq, p.conn_id, p.sender, p.recipient, p.id, p.us, d.seq AS drain_seq,
    d.ts AS drain_ts, d.conn_id AS drain_conn_id, d.client_id AS drain_client_id, d.us - p.us AS wait_us
FROM (SELECT * FROM decoded_log WHERE is_parcel) p
ANTI JOIN live_writes l ON l.relay_id = p.relay_id AND l.parcel_seq = p.seq
ASOF LEFT JOIN decoded_log d ON d.relay_id = p.relay_id AND d.sender = p.recipient AND d.seq >= p.seq
