SELECT relay_id, parcel_seq, recipient, id, drain_seq, drain_conn_id, wait_us FROM queued_parcels
