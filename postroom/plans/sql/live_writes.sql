SELECT p.relay_id, p.seq AS parcel_seq, s.conn_id, p.ts, p.recipient, p.id, s.client_id, p.us - s.us AS silence_us
FROM decoded_log p
JOIN name_spans s ON s.relay_id = p.relay_id AND s.user_name = p.recipient
WHERE p.is_parcel AND s.seq < p.seq AND p.seq <= coalesce(s.to_seq, p.seq)
