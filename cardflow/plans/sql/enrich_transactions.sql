SELECT seq, transaction_id, card_id, customer_id, credit_limit, current_balance, customer_zip,
       merchant_zip
FROM {enriched_transactions}
