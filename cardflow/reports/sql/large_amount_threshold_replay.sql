WITH offered AS (
    SELECT *, unnest([10, 25, 50, 75, 100]) AS threshold_pct FROM {enriched_transactions}
)
SELECT threshold_pct, outcome, count(*) AS row_count, count(DISTINCT card_id) AS card_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM {rule_verdicts} GROUP BY ALL
