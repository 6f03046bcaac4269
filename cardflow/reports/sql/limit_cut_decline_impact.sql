WITH next_period AS MATERIALIZED (
    SELECT t.* REPLACE (coalesce(s.current_balance, 0) AS current_balance), 50 AS threshold_pct,
           coalesce(s.credit_limit, 0) AS settled_limit
    FROM {enriched_transactions} t JOIN {settle_ledger} s USING (card_id)
), before_cut AS (
    WITH offered AS (FROM next_period) FROM {rule_verdicts}
), after_cut AS (
    WITH offered AS (SELECT * REPLACE (settled_limit AS credit_limit) FROM next_period)
    FROM {rule_verdicts}
)
SELECT seq, b.card_id, b.amount, b.credit_limit AS old_limit, a.credit_limit AS new_limit,
       b.outcome AS old_outcome, a.outcome AS new_outcome
FROM before_cut b JOIN after_cut a USING (seq)
WHERE a.outcome <> b.outcome
