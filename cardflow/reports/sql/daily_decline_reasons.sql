SELECT *, row_count / sum(row_count) OVER (PARTITION BY day) AS share
FROM (
    SELECT timestamp::DATE AS day, outcome, count(*) AS row_count,
           sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM {judged_transactions} WHERE timestamp IS NOT NULL GROUP BY ALL
)
