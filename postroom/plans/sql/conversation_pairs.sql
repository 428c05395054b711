SELECT user_a, user_b, count(*) FILTER (sender = user_a) AS a_to_b, count(*) FILTER (sender = user_b) AS b_to_a,
    count(file) AS with_file, count(*) FILTER (sender <> sender_before) AS turns,
    min(ts) AS first_at, max(ts) AS last_at
FROM (SELECT *, lag(sender) OVER (PARTITION BY user_a, user_b ORDER BY ts, id) AS sender_before FROM letters)
GROUP BY ALL
