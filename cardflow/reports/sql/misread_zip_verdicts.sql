WITH reread AS (
    SELECT seq, card_id, amount,
           coalesce(left(customer_zip, 1) <> left(merchant_zip, 1), false) AS read_as_far,
           nullif(regexp_extract(address, '(?s)^.*' || {zip_pattern}, 1), '') AS home,
           nullif(regexp_extract(location, '(?s)^.*' || {zip_pattern}, 1), '') AS merchant
    FROM {enriched_transactions} JOIN customers USING (customer_id)
    WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
)
SELECT seq, card_id, amount, if(read_as_far, 'wrongly_far', 'wrongly_near') AS finding,
       home AS customer_zip, merchant AS merchant_zip
FROM reread
WHERE read_as_far <> coalesce(left(home, 1) <> left(merchant, 1), false)
