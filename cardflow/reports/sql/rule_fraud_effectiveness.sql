SELECT outcome, count(*) AS row_count, count(*) FILTER (is_fraud) AS fraud_rows,
       count(*) FILTER (NOT is_fraud) AS good_rows,
       coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(28, 2) AS fraud_amount,
       fraud_rows / nullif(fraud_rows + good_rows, 0) AS fraud_rate
FROM {judged_transactions}
LEFT JOIN (SELECT transaction_id, bool_or(is_fraud) AS is_fraud FROM fraud_labels GROUP BY ALL)
    USING (transaction_id)
GROUP BY outcome
