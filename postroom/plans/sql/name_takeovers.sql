SELECT s.relay_id, s.seq, s.conn_id, old_name, s.user_name AS new_name,
    (
        SELECT count(*) FROM parcel_fates f WHERE f.relay_id = s.relay_id AND f.end_seq = s.seq AND status = 'drained'
    ) AS drained,
    (
        SELECT count(*) FROM live_writes l
        WHERE l.relay_id = s.relay_id AND l.conn_id = s.conn_id
            AND parcel_seq > s.seq AND parcel_seq <= coalesce(p.to_seq, parcel_seq)
    ) AS received_live
FROM name_spans s
JOIN presence_intervals p ON p.relay_id = s.relay_id AND p.from_seq = s.seq
WHERE old_name <> '' AND s.user_name <> ''
