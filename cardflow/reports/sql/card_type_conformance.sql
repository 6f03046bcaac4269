SELECT card_id, c.card_type_id, credit_limit, credit_score,
       CASE WHEN credit_limit IS NULL OR t.card_type_id IS NULL THEN 'unknown'
            WHEN credit_limit < credit_limit_min THEN 'below'
            WHEN credit_limit > credit_limit_max THEN 'above' ELSE 'within' END AS limit_check,
       CASE WHEN credit_score IS NULL OR t.card_type_id IS NULL THEN 'unknown'
            WHEN credit_score < credit_score_min THEN 'below'
            WHEN credit_score > credit_score_max THEN 'above' ELSE 'within' END AS score_check
FROM cards c
LEFT JOIN customers USING (customer_id)
LEFT JOIN credit_card_types t ON t.card_type_id = c.card_type_id
