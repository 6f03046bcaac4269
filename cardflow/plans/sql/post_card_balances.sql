SELECT card_id, current_balance AS opening_balance, count(seq) AS posted_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount,
       coalesce(coalesce(current_balance, 0) + sum(amount), current_balance)::DECIMAL(28, 2)
           AS closing_balance
FROM cards LEFT JOIN {accepted_rows} USING (card_id)
GROUP BY card_id, current_balance
