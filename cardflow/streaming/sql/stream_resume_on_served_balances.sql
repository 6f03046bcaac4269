WITH messages AS MATERIALIZED (
    SELECT *, nullif(regexp_extract(location, {zip_pattern}, 1), '') AS merchant_zip,
           50 AS threshold_pct,
           if(seq >= (SELECT min(seq) FROM transaction_messages WHERE received_at >= '2025-03-25'),
              2, 1) AS run_number
    FROM {decode_messages}
), first_run AS MATERIALIZED (
    WITH offered AS (
        SELECT m.*, coalesce(credit_limit, 0) AS credit_limit,
               coalesce(current_balance, 0) AS current_balance, customer_zip
        FROM messages m LEFT JOIN {card_terms} USING (card_id)
        WHERE run_number = 1
    )
    FROM {rule_verdicts}
), carried AS (
    SELECT card_id, arg_max(pending_balance, seq) AS balance FROM first_run GROUP BY card_id
), served AS (
    FROM card_updates WHERE card_id IN (SELECT card_id FROM cards)
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY seq DESC) = 1
), second_run AS (
    WITH offered AS (
        SELECT m.*, customer_zip,
               coalesce(if(s.seq IS NULL, c.credit_limit, s.credit_limit), 0) AS credit_limit,
               coalesce(if(s.seq IS NULL, coalesce(carried.balance, c.current_balance),
                           s.current_balance), 0) AS current_balance
        FROM messages m
        LEFT JOIN {card_terms} c USING (card_id)
        LEFT JOIN carried USING (card_id)
        LEFT JOIN served s USING (card_id)
        WHERE run_number = 2
    )
    FROM {rule_verdicts}
)
SELECT seq, run_number, transaction_id, card_id, amount, credit_limit, status, decline_reason,
       pending_balance
FROM (FROM first_run UNION ALL BY NAME FROM second_run)
