SELECT transaction_id, seq, received_at, card_id, amount FROM {decode_messages}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1
