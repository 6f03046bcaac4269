WITH used AS (
    SELECT * FROM card_transactions
    WHERE card_id IS NOT NULL AND timestamp IS NOT NULL AND amount IS NOT NULL
)
SELECT t.seq, t.card_id,
       count(*) FILTER (h.timestamp >= t.timestamp - INTERVAL 1 HOUR) AS count_1h,
       count(*) FILTER (h.timestamp >= t.timestamp - INTERVAL 24 HOUR) AS count_24h,
       sum(if(h.timestamp >= t.timestamp - INTERVAL 24 HOUR, h.amount, 0))::DECIMAL(28, 2)
           AS amount_24h,
       min(epoch_us(t.timestamp) - epoch_us(h.timestamp)) // 1000000 AS seconds_since_previous,
       CASE WHEN t.merchant_name IS NOT NULL
            THEN count(*) FILTER (h.merchant_name = t.merchant_name) = 0 END AS new_merchant
FROM used t LEFT JOIN used h ON h.card_id = t.card_id AND h.timestamp < t.timestamp
GROUP BY t.seq, t.card_id, t.merchant_name
