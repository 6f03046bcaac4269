SELECT * EXCLUDE (gap), gap // 1000000 AS gap_seconds
FROM (
    SELECT transaction_id, lag(transaction_id) OVER same_charge AS previous_transaction_id, card_id,
           merchant_name, amount,
           epoch_us(timestamp) - epoch_us(lag(timestamp) OVER same_charge) AS gap
    FROM {first_rows}
    WHERE transaction_type = 'purchase' AND amount > 0 AND card_id IS NOT NULL
      AND timestamp IS NOT NULL AND merchant_name IS NOT NULL
    WINDOW same_charge AS (PARTITION BY card_id, merchant_name, amount
                           ORDER BY timestamp, transaction_id)
)
WHERE gap <= 120000000
