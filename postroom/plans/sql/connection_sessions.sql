SELECT relay_id, conn_id,
    arg_min(ts, seq) FILTER (kind = 'open') AS opened_at, arg_max(ts, seq) FILTER (kind = 'close') AS closed_at,
    epoch_us(closed_at) - epoch_us(opened_at) AS duration_us,
    count(*) FILTER (kind = 'message') AS messages, count(*) FILTER (is_parcel) AS parcels,
    count(*) FILTER (is_identify AND NOT is_parcel) AS bare_identifies, count(error) AS malformed,
    sum(raw_size)::BIGINT AS raw_bytes, arg_max(sender, seq) FILTER (is_identify) AS last_user
FROM decoded_log
GROUP BY relay_id, conn_id
