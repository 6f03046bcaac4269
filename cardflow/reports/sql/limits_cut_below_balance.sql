SELECT card_id, s.customer_id, s.current_balance, c.credit_limit AS old_limit,
       s.credit_limit AS new_limit,
       (s.current_balance - s.credit_limit)::DECIMAL(18, 2) AS shortfall
FROM {settle_ledger} s JOIN cards c USING (card_id)
WHERE s.current_balance > s.credit_limit AND s.current_balance <= c.credit_limit
