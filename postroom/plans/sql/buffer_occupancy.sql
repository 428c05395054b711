WITH moves AS (
    SELECT relay_id, parcel_seq AS seq, 'queued' AS status FROM queued_parcels
    UNION ALL
    SELECT relay_id, end_seq, status FROM parcel_fates WHERE status IN ('drained', 'evicted')
), per_frame AS (
    SELECT relay_id, seq, to_timestamp(us // 3600000000 * 3600) AS hour_start,
        count(*) FILTER (status = 'queued') AS queued, count(*) FILTER (status = 'drained') AS drained,
        count(*) FILTER (status = 'evicted') AS evicted
    FROM decoded_log LEFT JOIN moves USING (relay_id, seq) GROUP BY ALL
)
SELECT relay_id, hour_start, sum(queued)::BIGINT AS queued, sum(drained)::BIGINT AS drained,
    sum(evicted)::BIGINT AS evicted, max(size)::INT AS peak_size, arg_max(size, seq)::INT AS end_size
FROM (SELECT *, sum(queued - drained - evicted) OVER (PARTITION BY relay_id ORDER BY seq) AS size FROM per_frame)
GROUP BY ALL
