WITH depths AS (
    SELECT relay_id, parcel_seq, drain_seq, max(place) AS deepest FROM buffer_ranks GROUP BY ALL
)
SELECT relay_id, capacity,
    count(drain_seq) FILTER (deepest <= capacity) AS drained, count(*) FILTER (deepest > capacity) AS evicted,
    count(*) FILTER (deepest <= capacity AND drain_seq IS NULL) AS pending,
    count(drain_seq) FILTER (deepest > capacity) AS missed
FROM (SELECT *, unnest([10, 100, 1000]) AS capacity FROM depths)
GROUP BY ALL
