SELECT m.id, m.sender, m.recipient, m.sent_at, m.delivered_at,
    max(epoch_us(m.delivered_at) - epoch_us(later.delivered_at)) AS behind_us
FROM message_fates m
JOIN message_fates later USING (sender, recipient)
WHERE later.sent_at > m.sent_at AND later.delivered_at < m.delivered_at
GROUP BY ALL
