SELECT id AS customer_id, cell['name'].text AS name, cell['phone_number'].text AS phone_number,
       cell['address'].text AS address, cell['email'].text AS email,
       cell['credit_score'].as_integer::INT AS credit_score,
       cell['annual_income'].as_money AS annual_income
FROM {checked_records}
WHERE table_name = 'customers' AND outcome = 'good'
