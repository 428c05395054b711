WITH entrants AS (
    SELECT client_id, id, relay_id, min(event_no) AS event_no, arg_min(epoch_us(ts), event_no) AS us
    FROM decoded_receipts WHERE run_mode = 'listen' AND is_parcel AND id IS NOT NULL GROUP BY ALL
), results AS (
    SELECT relay_id, event_no = min(event_no) OVER race AS won, us - arg_min(us, event_no) OVER race AS lag_us
    FROM entrants WINDOW race AS (PARTITION BY client_id, id) QUALIFY count(*) OVER race > 1
)
SELECT relay_id, count(*) AS races, count(*) FILTER (won) AS wins, wins / races AS win_share,
    avg(lag_us) FILTER (NOT won) AS mean_lag_us, max(lag_us) FILTER (NOT won) AS max_lag_us
FROM results
GROUP BY relay_id
