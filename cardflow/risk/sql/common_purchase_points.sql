WITH used AS (SELECT * FROM card_transactions WHERE card_id IS NOT NULL AND timestamp IS NOT NULL),
frauds AS (
    SELECT card_id, min(timestamp) AS first_fraud FROM used
    WHERE transaction_id IN (SELECT transaction_id FROM fraud_labels WHERE is_fraud)
    GROUP BY card_id
)
SELECT merchant_name, count(DISTINCT card_id) AS card_count,
       count(DISTINCT card_id)
           FILTER (timestamp < first_fraud AND timestamp >= first_fraud - INTERVAL 14 DAY)
           AS exposed_cards,
       exposed_cards / card_count AS exposure_rate
FROM used LEFT JOIN frauds USING (card_id)
WHERE merchant_name <> '' GROUP BY merchant_name HAVING card_count >= 5
