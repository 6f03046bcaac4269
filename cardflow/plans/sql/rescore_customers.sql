SELECT customer_id, if(total_limit <= 0, 0, 100 * total_balance / total_limit) AS usage_pct,
       credit_score AS old_score, if(total_limit IS NULL, 0, {usage_change}) AS score_change,
       credit_score + score_change AS new_score
FROM customers LEFT JOIN {posted_totals} USING (customer_id)
