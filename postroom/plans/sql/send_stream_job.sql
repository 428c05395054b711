SELECT relay_id, count(*) AS envelopes, count(*) FILTER (text <> '' OR path <> '') AS parcels,
    count(DISTINCT request_id) FILTER (text <> '' OR path <> '') AS distinct_ids,
    coalesce(sum(strlen(text)), 0)::BIGINT AS text_bytes,
    coalesce(sum(octet_length(content)) FILTER (path <> ''), 0)::BIGINT AS file_bytes
FROM request_entries
WHERE reachable AND NOT is_unreadable
GROUP BY relay_id
