SELECT *, (epoch_us(newest_seen) - epoch_us(timestamp)) // 1000000 AS late_seconds
FROM (
    SELECT seq, card_id, timestamp,
           max(timestamp) OVER (PARTITION BY card_id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM card_transactions WHERE card_id IS NOT NULL AND timestamp IS NOT NULL
)
WHERE timestamp + INTERVAL 600 SECOND < newest_seen
