SELECT w.relay_id, w.seq, w.conn_id, ord, via, parcel_seq, p.id, coalesce(p.raw, '{}') AS raw
FROM relay_writes w
LEFT JOIN decoded_log p ON p.relay_id = w.relay_id AND p.seq = w.parcel_seq
