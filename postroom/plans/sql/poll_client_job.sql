SELECT client_id, id, event_no, relay_id, line, safe_name, byte_count, content_md5, file_error AS error
FROM accepted_copies
WHERE run_mode = 'poll'
