SELECT card_id, transaction_id, count(*) + 1 AS postings,
       sum(amount)::DECIMAL(28, 2) AS excess_amount
FROM (
    SELECT * FROM {accepted_rows} WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id, transaction_id ORDER BY seq) > 1
)
GROUP BY ALL
