-- At each append, every undrained parcel's place counted from the newest.
SELECT w.relay_id, w.parcel_seq, w.drain_seq, a.parcel_seq AS at_seq,
    row_number() OVER (PARTITION BY a.relay_id, a.parcel_seq ORDER BY w.parcel_seq DESC) AS place
FROM queued_parcels a
JOIN queued_parcels w ON w.relay_id = a.relay_id
WHERE a.parcel_seq BETWEEN w.parcel_seq AND coalesce(w.drain_seq, a.parcel_seq)
