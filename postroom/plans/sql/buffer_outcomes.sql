SELECT relay_id, parcel_seq, recipient, id, status, end_seq FROM parcel_fates WHERE status <> 'live'
