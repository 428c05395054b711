SELECT client_id, safe_name AS file_name, id, event_no, content FROM accepted_copies WHERE content IS NOT NULL
UNION ALL
SELECT client_id, file_name, NULL, NULL, content FROM saved_files
