SELECT relay_id, parcel_seq, recipient, id, count(*) AS connections, min(silence_us) AS least_silence_us
FROM live_writes
GROUP BY ALL
HAVING least_silence_us > 40000000
