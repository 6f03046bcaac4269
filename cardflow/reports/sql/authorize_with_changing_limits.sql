WITH in_force AS (
    SELECT t.seq, coalesce(u.credit_limit, 0) AS updated_limit
    FROM card_transactions t
    JOIN card_updates u ON u.card_id = t.card_id AND u.updated_at <= t.timestamp
    WHERE t.card_id IN (SELECT card_id FROM cards)
    QUALIFY row_number() OVER (PARTITION BY t.seq ORDER BY u.updated_at DESC, u.seq DESC) = 1
), offered AS (
    SELECT * REPLACE (coalesce(updated_limit, credit_limit) AS credit_limit), 50 AS threshold_pct
    FROM {enriched_transactions} LEFT JOIN in_force USING (seq)
)
SELECT seq, card_id, credit_limit, outcome, pending_balance FROM {rule_verdicts}
