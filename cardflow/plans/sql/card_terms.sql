-- Each stored card with the ZIP of its owner's address.
SELECT cards.*, nullif(regexp_extract(address, {zip_pattern}, 1), '') AS customer_zip
FROM cards LEFT JOIN customers USING (customer_id)
