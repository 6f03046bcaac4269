SELECT * EXCLUDE (score_change) FROM {settle_ledger} WHERE EXISTS {accepted_rows}
UNION ALL
SELECT card_id, customer_id, current_balance, credit_limit, credit_score
FROM cards LEFT JOIN customers USING (customer_id) WHERE NOT EXISTS {accepted_rows}
