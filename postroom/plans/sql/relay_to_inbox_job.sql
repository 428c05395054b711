SELECT w.client_id, p.id, w.ts, w.relay_id, w.seq, parcel_seq, via, p.sender, p.text,
    p.file IS NOT NULL AND p.filename IS NOT NULL AS has_file,
    count(*) OVER (PARTITION BY w.client_id, p.id) AS copies
FROM relay_writes w
JOIN decoded_log p ON p.relay_id = w.relay_id AND p.seq = w.parcel_seq
WHERE w.client_id IS NOT NULL AND p.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY w.client_id, p.id ORDER BY w.ts, w.relay_id, w.seq, ord, w.conn_id) = 1
