SELECT relay_id, log_date, max(connections) AS peak_open, first(seq ORDER BY connections DESC, seq) AS peak_seq,
    max(users) AS peak_users
FROM (
    SELECT f.relay_id, log_date, seq, count(user_name) AS connections, count(DISTINCT nullif(user_name, '')) AS users
    FROM decoded_log f
    LEFT JOIN presence_intervals p ON p.relay_id = f.relay_id AND seq >= from_seq AND seq < coalesce(to_seq, seq + 1)
    GROUP BY ALL
)
GROUP BY ALL
