SELECT *, 'Got string: ' || text AS line, octet_length(content) AS byte_count, md5(content) AS content_md5,
    count(*) OVER (PARTITION BY client_id, id) AS copies
FROM decoded_receipts
WHERE id IS NOT NULL AND (run_mode = 'listen' OR run_mode = 'poll' AND event_no <= coalesce(stop_event_no, event_no))
QUALIFY event_no = min(event_no) OVER (PARTITION BY client_id, id)
