WITH attempts AS (
    SELECT relay_id, client_id, ts, kind,
        count(*) FILTER (kind = 'open') OVER (PARTITION BY relay_id ORDER BY ts, client_id, event_no) AS opens
    FROM decoded_receipts WHERE kind IN ('open', 'refused')
)
SELECT r.relay_id, row_number() OVER (PARTITION BY r.relay_id ORDER BY r.opens) AS outage_no,
    min(r.ts) AS first_refused, max(r.ts) AS last_refused, count(*) AS refusals,
    count(DISTINCT r.client_id) AS client_count, min(o.ts) AS recovered_at
FROM attempts r
LEFT JOIN attempts o ON o.kind = 'open' AND o.relay_id = r.relay_id AND o.opens = r.opens + 1
WHERE r.kind = 'refused'
GROUP BY r.relay_id, r.opens
