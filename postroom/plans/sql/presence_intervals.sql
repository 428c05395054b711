SELECT relay_id, seq AS from_seq, conn_id, user_name, lead(seq) OVER connection AS to_seq, ts AS from_ts,
    lead(ts) OVER connection AS to_ts, to_come - lead(to_come, 1, 0) OVER connection AS identifies
FROM (
    SELECT *, count(*) FILTER (is_identify) OVER (PARTITION BY relay_id, conn_id ORDER BY seq DESC) AS to_come
    FROM name_spans
)
WHERE user_name IS DISTINCT FROM old_name
WINDOW connection AS (PARTITION BY relay_id, conn_id ORDER BY seq)
QUALIFY user_name IS NOT NULL
