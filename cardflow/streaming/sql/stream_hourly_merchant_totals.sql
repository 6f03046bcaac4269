SELECT merchant_name, date_trunc('hour', timestamp) AS hour_start, count(*) AS row_count,
       sum(greatest(amount, 0))::DECIMAL(28, 2) AS charges,
       sum(least(amount, 0))::DECIMAL(28, 2) AS credits
FROM card_transactions
WHERE timestamp IS NOT NULL AND amount IS NOT NULL AND merchant_name <> ''
GROUP BY ALL
