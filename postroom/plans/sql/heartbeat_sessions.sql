SELECT relay_id, sender AS user_name, min(ts) AS session_start, max(ts) AS last_seen, count(*) AS identifies,
    count(DISTINCT conn_id) AS connections
FROM (
    SELECT *, count(*) FILTER (pause_us > 40000000) OVER (PARTITION BY relay_id, sender ORDER BY us) AS session_no
    FROM (
        SELECT *, us - lag(us) OVER (PARTITION BY relay_id, sender ORDER BY us) AS pause_us
        FROM decoded_log WHERE is_identify
    )
)
GROUP BY relay_id, sender, session_no
