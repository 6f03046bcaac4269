WITH labeled AS (
    SELECT customer_id, coalesce(card_type_id::VARCHAR, 'unknown') AS type_label,
           coalesce(left(customer_zip, 1), 'unknown') AS region_label,
           coalesce(credit_limit, 0) AS credit_limit, coalesce(current_balance, 0) AS balance
    FROM {card_terms}
)
SELECT coalesce(type_label, 'all') AS card_type, coalesce(region_label, 'all') AS region,
       count(*) AS card_count, count(DISTINCT customer_id) AS customer_count,
       sum(credit_limit)::DECIMAL(28, 2) AS total_limit,
       sum(balance)::DECIMAL(28, 2) AS total_balance,
       if(total_limit > 0, 100 * total_balance / total_limit, 0) AS usage_pct,
       count(*) FILTER (balance > credit_limit) AS over_limit_cards
FROM labeled GROUP BY CUBE (type_label, region_label) HAVING count(*) > 0
