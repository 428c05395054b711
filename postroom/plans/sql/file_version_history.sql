SELECT client_id, file_name, (row_number() OVER in_order)::INT AS version_no, id, event_no AS from_event_no,
    lead(event_no) OVER in_order AS to_event_no, octet_length(content) AS byte_count, md5(content) AS content_md5
FROM (
    SELECT * FROM folder_writes
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY client_id, file_name ORDER BY event_no NULLS FIRST)
)
WINDOW in_order AS (PARTITION BY client_id, file_name ORDER BY event_no NULLS FIRST)
