SELECT client_id, file_name,
    CASE count(id) OVER same_file WHEN 0 THEN 'kept' WHEN count(*) OVER same_file THEN 'inserted' ELSE 'replaced' END
        AS action,
    count(id) OVER same_file AS writes, id, octet_length(content) AS byte_count, md5(content) AS content_md5
FROM folder_writes
WINDOW same_file AS (PARTITION BY client_id, file_name)
QUALIFY event_no IS NOT DISTINCT FROM max(event_no) OVER same_file
