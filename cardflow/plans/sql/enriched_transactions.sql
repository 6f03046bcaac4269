-- Every stored transaction with its card's terms and its merchant's ZIP.
SELECT t.*, customer_id, coalesce(credit_limit, 0) AS credit_limit,
       coalesce(current_balance, 0) AS current_balance, customer_zip,
       nullif(regexp_extract(location, {zip_pattern}, 1), '') AS merchant_zip
FROM card_transactions t LEFT JOIN {card_terms} USING (card_id)
