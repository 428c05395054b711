SELECT relay_id, count(drain_seq) FILTER (place = 1) AS collectable,
    max(if(drain_seq IS NULL, 1, place)) AS needed_capacity, max(place) AS unlimited_peak
FROM buffer_ranks
GROUP BY relay_id
