SELECT *, least(sender, recipient) AS user_a, greatest(sender, recipient) AS user_b
FROM decoded_log
WHERE is_parcel AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, relay_id, seq) = 1
    AND sender <> '' AND recipient <> '' AND sender <> recipient
