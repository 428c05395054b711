SELECT * EXCLUDE (waits), waits[(50 * drained + 99) // 100] AS p50_wait_us,
    waits[(95 * drained + 99) // 100] AS p95_wait_us, waits[-1] AS max_wait_us
FROM (
    SELECT relay_id, log_date, count(*) AS parcels,
        count(*) FILTER (status = 'live') AS live, count(*) FILTER (status = 'drained') AS drained,
        count(*) FILTER (status = 'evicted') AS evicted, count(*) FILTER (status = 'pending') AS pending,
        list(wait_us ORDER BY wait_us) FILTER (status = 'drained') AS waits
    FROM parcel_fates GROUP BY ALL
)
