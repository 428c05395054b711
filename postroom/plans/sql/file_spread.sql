WITH RECURSIVE transfers AS MATERIALIZED (
    SELECT md5(content) AS content_md5, sender, recipient, ts,
        first(sender) OVER (PARTITION BY content ORDER BY ts, relay_id, seq) AS origin
    FROM decoded_log WHERE octet_length(content) > 0 AND sender <> '' AND recipient <> ''
), chains AS (
    SELECT content_md5, recipient AS user_name, origin, 1 AS hops, ts FROM transfers WHERE sender = origin
    UNION
    SELECT t.content_md5, t.recipient, t.origin, hops + 1, t.ts
    FROM chains c JOIN transfers t ON t.content_md5 = c.content_md5 AND t.sender = c.user_name AND t.ts > c.ts
)
SELECT content_md5, user_name, origin, min(hops) AS hops, min(ts) AS reached_at
FROM chains
WHERE user_name <> origin
GROUP BY ALL
