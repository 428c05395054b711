SELECT client_id, safe_name, id, event_no, byte_count, content_md5, count(*) OVER same_file AS writes
FROM listener_job
WHERE content_md5 IS NOT NULL
WINDOW same_file AS (PARTITION BY client_id, safe_name)
QUALIFY event_no = max(event_no) OVER same_file
