SELECT line_id, file_name, id AS card_id, cell['customer_id'].as_integer AS customer_id,
       cell['card_type_id'].as_integer AS card_type_id, cell['card_number'].text AS card_number,
       cell['expiration_date'].text AS expiration_date,
       cell['credit_limit'].as_money AS credit_limit,
       cell['current_balance'].as_money AS current_balance,
       cell['issue_date'].as_date AS issue_date, bad_column, outcome
FROM {checked_records}
WHERE table_name = 'cards'
