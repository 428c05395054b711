WITH carried AS (
    SELECT id, relay_id, bool_or(status IN ('live', 'drained')) AS delivers
    FROM parcel_fates WHERE id IS NOT NULL GROUP BY ALL
)
SELECT relay_id, count(*) AS ids_carried, count(*) FILTER (delivers) AS ids_delivered,
    count(*) FILTER (delivers AND deliverers = 1) AS sole_delivered,
    count(*) FILTER (delivers AND deliverers = 1 AND carriers > 1) AS rescued
FROM carried
JOIN (SELECT id, count(*) AS carriers, count(*) FILTER (delivers) AS deliverers FROM carried GROUP BY id) USING (id)
GROUP BY relay_id
