WITH spans AS (
    SELECT user_name, from_ts, coalesce(to_ts, last_heard) AS end_ts
    FROM presence_intervals
    JOIN (SELECT relay_id, conn_id, max(ts) AS last_heard FROM frames GROUP BY ALL) USING (relay_id, conn_id)
    WHERE user_name <> '' AND end_ts > from_ts
), starts AS (
    SELECT DISTINCT user_name, from_ts FROM spans s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans o WHERE o.user_name = s.user_name AND o.from_ts < s.from_ts AND o.end_ts >= s.from_ts
    )
), joined AS (
    SELECT s.user_name, p.from_ts, max(end_ts) AS end_ts
    FROM spans s ASOF JOIN starts p ON p.user_name = s.user_name AND p.from_ts <= s.from_ts GROUP BY ALL
)
SELECT user_name, count(*) AS periods, sum(epoch_us(end_ts) - epoch_us(from_ts))::BIGINT AS online_us,
    max(epoch_us(end_ts) - epoch_us(from_ts)) AS longest_us, min(from_ts) AS first_online, max(end_ts) AS last_online
FROM joined
GROUP BY user_name
