SELECT customer_id, nullif(name, '') AS name, nullif(phone_number, '') AS phone_number,
       nullif(address, '') AS address, nullif(email, '') AS email, credit_score, annual_income
FROM customers
