SELECT user_name, id, count(*) AS client_count, count(DISTINCT relay_id) AS relay_count, min(ts) AS first_at,
    max(ts) AS last_at, first(client_id ORDER BY ts, client_id) AS first_client_id
FROM accepted_copies
WHERE user_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
