SELECT relay_id, from_seq AS seq, 'bind' AS change, conn_id, user_name, from_ts AS ts FROM presence_intervals
UNION ALL
SELECT relay_id, to_seq, 'unbind', conn_id, user_name, to_ts FROM presence_intervals WHERE to_seq IS NOT NULL
