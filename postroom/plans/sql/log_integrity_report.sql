SELECT relay_id, count(*) AS frame_count, sum(copies - 1)::BIGINT AS repeated_rows,
    count(DISTINCT conn_id) AS connections,
    connections - count(DISTINCT conn_id) FILTER (kind = 'open') AS without_open,
    connections - count(DISTINCT conn_id) FILTER (kind = 'close') AS without_close,
    count(*) FILTER (ts < ts_before) AS clock_steps, count(*) FILTER (soonest < logged_at) AS overtaken,
    max(epoch_us(logged_at) - epoch_us(ts)) AS max_delay_us
FROM (
    SELECT *, lag(ts) OVER (PARTITION BY relay_id ORDER BY seq) AS ts_before,
        min(logged_at) OVER (PARTITION BY relay_id ORDER BY seq DESC) AS soonest
    FROM (SELECT relay_id, seq, ts, conn_id, kind, logged_at, count(*) AS copies FROM frames GROUP BY ALL)
)
GROUP BY relay_id
