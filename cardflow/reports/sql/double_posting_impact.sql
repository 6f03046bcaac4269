WITH totals AS (
    SELECT customer_id, extra, total_limit, total_balance + extra * net_amount AS total_balance
    FROM {posted_totals} SEMI JOIN customers USING (customer_id), (VALUES (0), (1)) postings(extra)
), reviewed AS (
    SELECT customer_id, extra, total_balance::DECIMAL(28, 2) AS balance, score_change,
           coalesce(sum({limit_after_change}), 0)::DECIMAL(28, 2) AS new_limit
    FROM (SELECT *, {usage_change} AS score_change FROM totals) JOIN cards USING (customer_id)
    GROUP BY customer_id, extra, total_balance, score_change
)
SELECT customer_id, once.balance AS balance_once, twice.balance AS balance_twice,
       once.score_change AS change_once, twice.score_change AS change_twice,
       once.new_limit AS limit_once, twice.new_limit AS limit_twice
FROM reviewed once JOIN reviewed twice USING (customer_id)
WHERE once.extra = 0 AND twice.extra = 1 AND once.score_change <> twice.score_change
