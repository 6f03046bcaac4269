SELECT * FROM {approved_report} ORDER BY transaction_id NULLS LAST, seq LIMIT 5
