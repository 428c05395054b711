SELECT client_id, id, bad.event_no AS bad_event_no, bad.file_error AS error, good.event_no AS good_event_no,
    good.relay_id AS good_relay_id, good.safe_name, octet_length(good.content) AS byte_count,
    md5(good.content) AS content_md5
FROM accepted_copies bad
JOIN decoded_receipts good USING (client_id, id)
WHERE bad.file_error IS NOT NULL AND good.content IS NOT NULL AND good.event_no > bad.event_no
QUALIFY good.event_no = min(good.event_no) OVER (PARTITION BY client_id, id)
