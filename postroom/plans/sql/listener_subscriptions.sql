SELECT e.client_id, url_no::INT AS url_no, e.url, r.relay_id,
    count(DISTINCT event_no) FILTER (kind = 'open') AS opens,
    count(DISTINCT event_no) FILTER (kind = 'refused') AS refusals,
    CASE
        WHEN r.relay_id IS NULL THEN 'unknown_url' WHEN opens > 0 THEN 'connected' WHEN refusals > 0 THEN 'refused'
        ELSE 'silent'
    END AS state
FROM (
    SELECT client_id, unnest(string_split(urls, ',')) AS url, generate_subscripts(string_split(urls, ','), 1) AS url_no
    FROM client_runs WHERE run_mode = 'listen'
) e
LEFT JOIN relays r ON r.url = e.url
LEFT JOIN receipts t ON t.client_id = e.client_id AND t.relay_id = r.relay_id
GROUP BY e.client_id, url_no, e.url, r.relay_id
