WITH RECURSIVE ties AS MATERIALIZED (
    SELECT sender AS a, recipient AS b FROM decoded_log WHERE is_parcel AND a <> '' AND b <> '' AND a <> b
    INTERSECT
    SELECT recipient, sender FROM decoded_log WHERE is_parcel
), reach AS (
    SELECT sender AS user_name, sender AS other FROM decoded_log WHERE sender <> ''
    UNION
    SELECT user_name, b FROM reach JOIN ties ON a = other
)
SELECT user_name, min(other) AS group_name, count(*) AS group_size,
    (SELECT count(*) FROM ties WHERE a = user_name) AS links
FROM reach
GROUP BY user_name
