SELECT sha256(content) AS content_sha256, octet_length(content) AS byte_count, count(*) AS copies,
    count(DISTINCT id) AS id_count, count(DISTINCT safe_name) AS name_count, min(ts) AS first_seen,
    octet_length(content) * (count(*) - 1) AS bytes_saved
FROM decoded_log
WHERE content IS NOT NULL
GROUP BY content
