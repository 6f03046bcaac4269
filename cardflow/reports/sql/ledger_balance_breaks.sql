SELECT *, (pending_balance - expected_balance)::DECIMAL(28, 2) AS difference
FROM (
    SELECT seq, card_id, lag(seq) OVER arrival AS previous_seq,
           (coalesce(lag(pending_balance) OVER arrival, current_balance, 0)::DECIMAL(28, 2)
            + if(status IN ('pending', 'approved'), amount, 0))::DECIMAL(28, 2) AS expected_balance,
           pending_balance
    FROM stream_ledger LEFT JOIN cards USING (card_id)
    WINDOW arrival AS (PARTITION BY card_id ORDER BY seq)
)
WHERE pending_balance <> expected_balance
