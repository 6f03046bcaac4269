WITH balances AS (
    SELECT seq, customer_id, amount, total_limit,
           total_balance + sum(amount) OVER (PARTITION BY customer_id ORDER BY seq) AS balance
    FROM {accepted_rows} JOIN cards USING (card_id) JOIN {customer_utilization} USING (customer_id)
    WHERE total_limit > 0
)
SELECT seq, customer_id, if(amount > 0, 'up', 'down') AS direction,
       balance::DECIMAL(28, 2) AS total_balance, total_limit
FROM balances
WHERE (balance * 10 > total_limit * 7) <> ((balance - amount) * 10 > total_limit * 7)
