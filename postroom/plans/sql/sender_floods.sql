SELECT relay_id, sender, max(recent) AS peak_load, first(ts ORDER BY recent DESC, ts) AS peak_at,
    min(ts) AS first_over_at, count(*) AS parcels_over
FROM (
    SELECT *, count(*) OVER (PARTITION BY relay_id, sender ORDER BY us RANGE 299999999 PRECEDING) AS recent
    FROM decoded_log WHERE is_parcel AND is_identify
)
WHERE recent > 100
GROUP BY ALL
