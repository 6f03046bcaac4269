-- The caller's `opening_cards` after its `postings` are settled, for the customers in `owners`.
WITH posted AS (
    SELECT card_id, customer_id, credit_limit,
           coalesce(coalesce(current_balance, 0) + net, current_balance)::DECIMAL(18, 2)
               AS current_balance
    FROM opening_cards
    LEFT JOIN (SELECT card_id, sum(amount) AS net FROM postings GROUP BY card_id) USING (card_id)
), totals AS (
    SELECT customer_id, coalesce(sum(current_balance), 0) AS total_balance,
           coalesce(sum(credit_limit), 0) AS total_limit
    FROM posted GROUP BY customer_id
), changes AS (
    SELECT customer_id, credit_score, {usage_change} AS score_change
    FROM totals JOIN owners USING (customer_id)
)
SELECT card_id, customer_id, current_balance, {limit_after_change} AS credit_limit, score_change,
       credit_score + score_change AS credit_score
FROM posted LEFT JOIN changes USING (customer_id)
