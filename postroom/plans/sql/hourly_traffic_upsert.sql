SELECT relay_id, to_timestamp(us // 3600000000 * 3600) AS hour_start, count(*) AS frame_count,
    count(*) FILTER (is_parcel) AS parcels, count(error) AS malformed, count(DISTINCT conn_id) AS connections,
    count(DISTINCT nullif(sender, '')) AS users, sum(raw_size)::BIGINT AS raw_bytes
FROM decoded_log
GROUP BY ALL
