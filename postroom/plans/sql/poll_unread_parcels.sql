SELECT client_id, event_no, relay_id, sender, id, stop_event_no,
    EXISTS (SELECT 1 FROM accepted_copies a WHERE a.client_id = r.client_id AND a.id = r.id) AS recovered
FROM decoded_receipts r
WHERE run_mode = 'poll' AND is_parcel AND event_no > stop_event_no
