-- The verdicts on the caller's `offered`: enriched transactions with a `threshold_pct`.
WITH RECURSIVE screened AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY card_id, threshold_pct ORDER BY seq) AS step,
           CASE WHEN amount < 0 AND coalesce(transaction_type, '') NOT IN ('refund', 'cancellation')
                    THEN 'negative_amount'
                WHEN abs(amount)::DECIMAL(38, 2) * 100
                     >= credit_limit::DECIMAL(38, 2) * threshold_pct THEN 'large_amount'
                WHEN left(customer_zip, 1) <> left(merchant_zip, 1) THEN 'far_merchant'
           END AS broken_rule
    FROM offered
    WHERE transaction_id IS NOT NULL AND card_id IS NOT NULL AND amount IS NOT NULL
), walk AS (
    SELECT card_id, threshold_pct, step, current_balance::DECIMAL(38, 2) AS balance
    FROM screened WHERE step = 1
    UNION ALL
    SELECT card_id, threshold_pct, step + 1,
           CASE WHEN broken_rule IS NULL AND balance + amount <= credit_limit
                THEN balance + amount ELSE balance END
    FROM walk JOIN screened USING (card_id, threshold_pct, step)
), decided AS (
    SELECT *, coalesce(broken_rule, CASE WHEN balance + amount > credit_limit THEN 'over_limit' END)
              AS decline_reason
    FROM screened JOIN walk USING (card_id, threshold_pct, step)
)
SELECT *, coalesce(decline_reason, 'pending') AS outcome,
       if(decline_reason IS NULL, 'pending', 'declined') AS status,
       if(decline_reason IS NULL, balance + amount, balance)::DECIMAL(18, 2) AS pending_balance
FROM decided
