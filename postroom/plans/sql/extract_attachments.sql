SELECT relay_id, seq AS parcel_seq, id, safe_name, octet_length(content) AS byte_count,
    md5(content) AS content_md5, file_error AS error
FROM decoded_log
WHERE file IS NOT NULL AND filename IS NOT NULL
