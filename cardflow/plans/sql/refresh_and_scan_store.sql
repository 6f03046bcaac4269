SELECT card_id, customer_id, credit_limit, current_balance, issue_date, address, t.name AS type_name
FROM cards
LEFT JOIN customers USING (customer_id)
LEFT JOIN credit_card_types t USING (card_type_id)
