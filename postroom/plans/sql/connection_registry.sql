SELECT relay_id, conn_id, user_name, client_id, seq AS last_seq, ts AS last_ts
FROM name_spans JOIN noon_cuts USING (relay_id)
WHERE user_name IS NOT NULL AND seq <= cut AND (to_seq IS NULL OR to_seq > cut)
