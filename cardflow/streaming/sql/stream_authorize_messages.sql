WITH offered AS (
    SELECT t.*, 50 AS threshold_pct, coalesce(credit_limit, 0) AS credit_limit,
           coalesce(current_balance, 0) AS current_balance, customer_zip,
           nullif(regexp_extract(location, {zip_pattern}, 1), '') AS merchant_zip
    FROM {decode_messages} t LEFT JOIN {card_terms} USING (card_id)
)
SELECT seq, transaction_id, card_id, amount, status, decline_reason, pending_balance
FROM {rule_verdicts}
