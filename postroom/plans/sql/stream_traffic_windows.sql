SELECT relay_id, to_timestamp(us // 300000000 * 300) AS window_start,
    count(*) FILTER (kind = 'open') AS opens, count(*) FILTER (kind = 'close') AS closes,
    count(*) FILTER (kind = 'message') AS messages, count(*) FILTER (is_parcel) AS parcels,
    count(error) AS malformed, sum(raw_size)::BIGINT AS raw_bytes
FROM decoded_log
WHERE epoch_us(logged_at) - us <= 600000000
GROUP BY ALL
