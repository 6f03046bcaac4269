SELECT p.seq AS purchase_seq, c.seq AS credit_seq, p.transaction_id, p.card_id,
       p.amount AS purchase_amount, c.amount AS credit_amount
FROM card_transactions p
JOIN card_transactions c ON c.related_transaction_id = p.transaction_id AND c.card_id = p.card_id
WHERE p.transaction_type = 'purchase' AND c.transaction_type IN ('refund', 'cancellation')
  AND c.timestamp BETWEEN p.timestamp AND p.timestamp + INTERVAL 30 DAY
