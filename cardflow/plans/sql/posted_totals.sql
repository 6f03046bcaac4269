-- Each card owner's totals once the stored ledger is posted.
SELECT customer_id, coalesce(sum(closing_balance), 0) AS total_balance,
       coalesce(sum(credit_limit), 0) AS total_limit, sum(net_amount) AS net_amount
FROM cards JOIN {post_card_balances} USING (card_id)
GROUP BY customer_id
