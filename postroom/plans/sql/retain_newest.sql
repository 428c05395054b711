SELECT relay_id, seq AS parcel_seq, row_number() OVER (PARTITION BY relay_id ORDER BY seq DESC)::INT AS recency,
    ts, sender, recipient, id
FROM decoded_log
WHERE is_parcel
QUALIFY recency <= 100
