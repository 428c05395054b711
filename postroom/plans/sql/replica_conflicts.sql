SELECT id, count(*) AS copies, count(DISTINCT (sender, recipient, text, file, filename)) AS variants,
    count(DISTINCT relay_id) AS relay_count,
    if(count(DISTINCT (sender, recipient)) > 1, 'address', 'payload') AS conflict, max(alike) AS largest_variant
FROM (
    SELECT *, count(*) OVER (PARTITION BY id, sender, recipient, text, file, filename) AS alike
    FROM decoded_log WHERE is_parcel AND id IS NOT NULL
)
GROUP BY id
HAVING variants > 1
