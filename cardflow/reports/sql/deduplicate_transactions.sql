WITH forms AS (
    SELECT transaction_id, count(*) > 1 AS conflicting
    FROM (SELECT DISTINCT * EXCLUDE (seq) FROM card_transactions) GROUP BY transaction_id
)
SELECT t.*, count(*) OVER (PARTITION BY transaction_id) AS copies, conflicting
FROM card_transactions t JOIN forms USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1
