SELECT relay_id, seq AS parcel_seq, id, ts, sender
FROM decoded_log p
WHERE is_parcel AND id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM decoded_log other
    WHERE other.is_parcel AND other.id = p.id AND other.relay_id <> p.relay_id AND abs(other.us - p.us) <= 60000000
)
