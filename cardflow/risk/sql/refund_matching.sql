WITH credits AS (
    SELECT *, CASE WHEN related_transaction_id IS NOT NULL
                   THEN -sum(amount) OVER (PARTITION BY related_transaction_id ORDER BY seq)
              END::DECIMAL(28, 2) AS refunded_total
    FROM card_transactions
    WHERE transaction_type IN ('refund', 'cancellation') AND amount IS NOT NULL
)
SELECT c.seq, c.related_transaction_id, c.amount, o.amount AS original_amount, refunded_total,
       CASE WHEN c.related_transaction_id IS NULL THEN 'no_reference'
            WHEN o.seq IS NULL THEN 'unknown_original'
            WHEN (c.card_id = o.card_id) IS NOT TRUE THEN 'other_card'
            WHEN o.transaction_type IS DISTINCT FROM 'purchase' OR o.amount IS NULL
                THEN 'not_purchase'
            WHEN refunded_total > o.amount THEN 'over_refunded'
            ELSE 'matched' END AS outcome
FROM credits c LEFT JOIN {first_rows} o ON o.transaction_id = c.related_transaction_id
