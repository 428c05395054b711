SELECT c.client_id, c.event_no, c.relay_id, o.event_no AS reopen_event_no, epoch_us(o.ts) - epoch_us(c.ts) AS gap_us,
    (
        SELECT count(*) FROM decoded_receipts r
        WHERE r.kind = 'refused' AND r.client_id = c.client_id AND r.relay_id = c.relay_id
            AND r.event_no > c.event_no AND r.event_no <= coalesce(o.event_no, r.event_no)
    ) AS refusals
FROM (SELECT * FROM decoded_receipts WHERE kind = 'close' AND run_mode = 'listen') c
ASOF LEFT JOIN (SELECT * FROM decoded_receipts WHERE kind = 'open') o
    ON o.client_id = c.client_id AND o.relay_id = c.relay_id AND o.event_no > c.event_no
