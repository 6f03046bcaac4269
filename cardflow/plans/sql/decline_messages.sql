SELECT seq, transaction_id, card_id,
       'Transaction ' || transaction_id || ' declined: ' || CASE decline_reason
           WHEN 'negative_amount' THEN 'Negative amount for non-refunded/cancelled transaction'
           WHEN 'large_amount'
               THEN 'Amount ' || abs(amount) || ' is >= 50% of credit limit ' || credit_limit
           WHEN 'far_merchant'
               THEN 'Merchant location ' || merchant_zip
                    || ' too far from customer ' || customer_zip
           ELSE 'Pending balance ' || (balance + amount) || ' exceeds credit limit ' || credit_limit
       END AS message
FROM {judged_transactions}
WHERE status = 'declined'
