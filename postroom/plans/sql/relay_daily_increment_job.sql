WITH loads AS (
    SELECT relay_id, seq, max(log_date) OVER (PARTITION BY relay_id ORDER BY seq) AS load_date FROM decoded_log
)
SELECT p.relay_id, parcel_seq, status, end_seq, began.load_date AS inserted_on, ended.load_date AS updated_on
FROM parcel_fates p
JOIN loads began ON began.relay_id = p.relay_id AND began.seq = parcel_seq
JOIN loads ended ON ended.relay_id = p.relay_id AND ended.seq = coalesce(end_seq, parcel_seq)
