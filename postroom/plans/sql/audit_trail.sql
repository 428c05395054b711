SELECT relay_id, seq, CASE kind WHEN 'open' THEN 'opened' WHEN 'close' THEN 'closed' ELSE 'received' END AS event,
    conn_id, ts, NULL::VARCHAR AS user_name
FROM decoded_log
UNION ALL
SELECT relay_id, seq, if(is_identify, 'bound', 'malformed'), conn_id, ts, sender
FROM decoded_log WHERE is_identify OR error IS NOT NULL
UNION ALL
SELECT relay_id, parcel_seq, 'sent_live', conn_id, ts, recipient FROM live_writes
