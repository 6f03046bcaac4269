SELECT customer_id, card_type_id, credit_score,
       (row_number() OVER (PARTITION BY customer_id
                           ORDER BY rewards_rate DESC NULLS LAST, card_type_id))::INT AS offer_rank
FROM customers CROSS JOIN credit_card_types
ANTI JOIN cards USING (customer_id, card_type_id)
WHERE credit_score BETWEEN coalesce(credit_score_min, credit_score)
                       AND coalesce(credit_score_max, credit_score)
