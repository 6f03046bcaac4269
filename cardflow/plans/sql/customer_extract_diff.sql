SELECT * FROM (
    SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           CASE WHEN change = 'changed' THEN concat_ws(',',
               if(nullif(o.name, '') IS DISTINCT FROM n.name, 'name', NULL),
               if(nullif(o.phone_number, '') IS DISTINCT FROM n.phone_number, 'phone_number', NULL),
               if(nullif(o.address, '') IS DISTINCT FROM n.address, 'address', NULL),
               if(nullif(o.email, '') IS DISTINCT FROM n.email, 'email', NULL),
               if(o.credit_score IS DISTINCT FROM n.credit_score, 'credit_score', NULL),
               if(o.annual_income IS DISTINCT FROM n.annual_income, 'annual_income', NULL))
           END AS changed_columns,
           o.credit_score AS old_score, n.credit_score AS new_score
    FROM customers o FULL JOIN {load_customers_csv} n ON o.customer_id = n.customer_id
)
WHERE changed_columns IS DISTINCT FROM ''
