SELECT customer_id, count(*) AS card_count,
       coalesce(sum(current_balance), 0)::DECIMAL(28, 2) AS total_balance,
       coalesce(sum(credit_limit), 0)::DECIMAL(28, 2) AS total_limit,
       if(total_limit > 0, 100 * total_balance / total_limit, 0) AS usage_pct
FROM cards WHERE customer_id IS NOT NULL GROUP BY customer_id
