SELECT f.*, e.* EXCLUDE (raw, error, is_parcel),
    CASE WHEN kind = 'message' AND f.raw IS NULL THEN 'invalid_json' ELSE e.error END AS error,
    coalesce(e.is_parcel, false) AS is_parcel,
    e.sender IS NOT NULL AS is_identify,
    CASE WHEN kind = 'message' THEN coalesce(strlen(f.raw), 0) ELSE 0 END AS raw_size,
    epoch_us(ts) AS us,
    make_timestamp(epoch_us(ts))::DATE AS log_date
FROM (SELECT DISTINCT * FROM frames) f
LEFT JOIN envelopes e ON e.raw = CASE WHEN kind = 'message' THEN f.raw END
