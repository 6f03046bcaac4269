SELECT seq, transaction_id, card_id, merchant_name, timestamp, amount, location, transaction_type,
       related_transaction_id, status, decline_reason, pending_balance
FROM {judged_transactions}
