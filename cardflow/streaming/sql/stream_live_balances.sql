SELECT card_id, credit_limit, coalesce(last_balance, current_balance) AS current_balance, last_seq
FROM cards LEFT JOIN (
    SELECT card_id, arg_max(pending_balance, seq) AS last_balance, max(seq) AS last_seq
    FROM {judged_transactions} WHERE status = 'pending' GROUP BY card_id
) USING (card_id)
