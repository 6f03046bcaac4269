SELECT seq, transaction_id,
       amount < 0 AND coalesce(transaction_type, '') NOT IN ('refund', 'cancellation')
           AS negative_amount,
       abs(amount)::DECIMAL(38, 2) * 2 >= credit_limit AS large_amount,
       coalesce(left(customer_zip, 1) <> left(merchant_zip, 1), false) AS far_merchant,
       negative_amount::INT + large_amount::INT + far_merchant::INT AS rules_hit
FROM {enriched_transactions}
WHERE transaction_id IS NOT NULL AND card_id IS NOT NULL AND amount IS NOT NULL
