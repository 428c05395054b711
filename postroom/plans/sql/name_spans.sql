SELECT relay_id, conn_id, client_id, seq, ts, us, is_identify,
    CASE WHEN kind = 'open' THEN '' ELSE sender END AS user_name,
    lag(CASE WHEN kind = 'open' THEN '' ELSE sender END) OVER connection AS old_name,
    lead(seq) OVER connection AS to_seq
FROM decoded_log
WHERE is_identify OR kind IN ('open', 'close')
WINDOW connection AS (PARTITION BY relay_id, conn_id ORDER BY seq)
