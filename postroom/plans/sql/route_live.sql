SELECT relay_id, parcel_seq, conn_id, ts, recipient, id FROM live_writes
