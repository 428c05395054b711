SELECT q.*, coalesce(path <> '' AND content IS NULL, false) AS is_unreadable, r.relay_id, r.reachable
FROM (SELECT *, unnest(string_split(urls, ',')) AS url FROM (SELECT DISTINCT * FROM requests)) q
LEFT JOIN relays r ON r.url = q.url
