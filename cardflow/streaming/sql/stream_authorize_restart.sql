SELECT seq, transaction_id, card_id, amount, status, decline_reason, pending_balance
FROM {judged_transactions}
