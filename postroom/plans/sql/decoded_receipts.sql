SELECT r.*, e.* EXCLUDE (raw), c.run_mode, c.user_name,
    min(event_no) FILTER (kind = 'message' AND r.raw = '{}') OVER (PARTITION BY r.client_id, conn_no) AS stop_event_no
FROM (SELECT DISTINCT * FROM receipts) r
LEFT JOIN envelopes e ON e.raw = CASE WHEN kind = 'message' THEN r.raw END
LEFT JOIN client_runs c ON c.client_id = r.client_id
