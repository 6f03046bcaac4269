SELECT * EXCLUDE (seq)
FROM (FROM customer_updates WHERE customer_id IS NOT NULL UNION ALL BY NAME FROM customers)
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1
