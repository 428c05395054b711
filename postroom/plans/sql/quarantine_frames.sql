SELECT relay_id, seq, conn_id, ts, error, raw FROM decoded_log WHERE error IS NOT NULL
