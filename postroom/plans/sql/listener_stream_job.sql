SELECT * EXCLUDE (copies, byte_count) FROM listener_job
