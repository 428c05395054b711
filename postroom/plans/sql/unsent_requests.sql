SELECT request_id, sender,
    CASE WHEN is_unreadable THEN 'unreadable_file' WHEN count(relay_id) = 0 THEN 'unknown_relays' ELSE 'unreachable' END
        AS reason,
    count(*)::INT AS entries, count(relay_id)::INT AS known_entries
FROM request_entries
GROUP BY request_id, sender, is_unreadable
HAVING is_unreadable OR count(*) FILTER (reachable) = 0
