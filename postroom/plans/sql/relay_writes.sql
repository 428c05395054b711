SELECT *, row_number() OVER (PARTITION BY relay_id, seq, conn_id ORDER BY step, parcel_seq)::INT AS ord
FROM (
    SELECT relay_id, parcel_seq AS seq, conn_id, client_id, ts, 1 AS step, 'live' AS via, parcel_seq FROM live_writes
    UNION ALL
    SELECT relay_id, parcel_seq, conn_id, client_id, ts, 2, 'sentinel', NULL FROM live_writes
    UNION ALL
    SELECT relay_id, drain_seq, drain_conn_id, drain_client_id, drain_ts, 3, 'drain', parcel_seq
    FROM parcel_fates WHERE status = 'drained'
    UNION ALL
    SELECT relay_id, seq, conn_id, client_id, ts, 4, 'sentinel', NULL FROM decoded_log WHERE is_identify
)
