SELECT relay_id, count(tried) AS attempts, count(*) FILTER (tried AND recorded) AS failed,
    count(*) FILTER (tried IS NULL) AS unmatched, failed / nullif(attempts, 0) AS failure_rate
FROM (
    SELECT relay_id, seq, conn_id, true AS tried FROM decoded_log WHERE is_identify
    UNION
    SELECT relay_id, parcel_seq, conn_id, true FROM live_writes
)
FULL JOIN (SELECT DISTINCT *, true AS recorded FROM failures) USING (relay_id, seq, conn_id)
GROUP BY relay_id
