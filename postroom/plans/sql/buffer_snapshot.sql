SELECT relay_id, parcel_seq, row_number() OVER (PARTITION BY relay_id ORDER BY parcel_seq)::INT AS slot,
    sender, recipient, id, moment_us - us AS age_us
FROM parcel_fates JOIN noon_cuts USING (relay_id)
WHERE parcel_seq <= cut AND (end_seq IS NULL OR end_seq > cut)
