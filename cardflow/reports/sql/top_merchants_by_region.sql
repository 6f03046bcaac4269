SELECT region, month,
       (row_number() OVER (PARTITION BY region, month ORDER BY net_amount DESC, merchant_name))::INT
           AS merchant_rank,
       merchant_name, net_amount, row_count
FROM (
    SELECT left(customer_zip, 1) AS region, date_trunc('month', timestamp)::DATE AS month,
           merchant_name, sum(amount)::DECIMAL(28, 2) AS net_amount, count(*) AS row_count
    FROM {accepted_rows} JOIN {card_terms} USING (card_id)
    WHERE timestamp IS NOT NULL AND merchant_name <> '' AND customer_zip IS NOT NULL
    GROUP BY ALL
)
QUALIFY merchant_rank <= 10
