WITH buffered AS (
    SELECT relay_id, parcel_seq, recipient, drain_seq,
        lead(parcel_seq, 100) OVER (PARTITION BY relay_id, recipient, drain_seq ORDER BY parcel_seq) AS evicted_seq
    FROM queued_parcels
)
SELECT relay_id, parcel_seq, recipient,
    CASE
        WHEN recipient IS NULL THEN 'unaddressed' WHEN evicted_seq IS NOT NULL THEN 'evicted'
        WHEN drain_seq IS NOT NULL THEN 'drained' ELSE 'pending'
    END AS status,
    CASE WHEN recipient IS NOT NULL THEN coalesce(evicted_seq, drain_seq) END AS end_seq
FROM buffered
UNION
SELECT relay_id, parcel_seq, recipient, 'live', parcel_seq FROM live_writes
