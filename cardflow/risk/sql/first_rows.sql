-- The row with the lowest `seq` of each transaction id.
SELECT * FROM card_transactions WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1
