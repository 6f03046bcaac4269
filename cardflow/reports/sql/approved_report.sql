SELECT seq, name, card_number, transaction_id, amount, 'approved' AS status
FROM {accepted_rows} JOIN cards USING (card_id) JOIN customers USING (customer_id)
