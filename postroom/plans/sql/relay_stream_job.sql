SELECT relay_id, parcel_seq, 'live' AS event, conn_id, parcel_seq AS seq, id, recipient FROM live_writes
UNION ALL
SELECT relay_id, parcel_seq, 'queued', conn_id, parcel_seq, id, recipient FROM parcel_fates WHERE status <> 'live'
UNION ALL
SELECT relay_id, parcel_seq, status, if(status = 'drained', drain_conn_id, conn_id), end_seq, id, recipient
FROM parcel_fates WHERE status IN ('drained', 'evicted')
