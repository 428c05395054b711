SELECT relay_id, max(seq) AS cut, epoch_us(TIMESTAMP '2025-03-11 12:00:00') AS moment_us
FROM decoded_log
WHERE us <= epoch_us(TIMESTAMP '2025-03-11 12:00:00')
GROUP BY relay_id
