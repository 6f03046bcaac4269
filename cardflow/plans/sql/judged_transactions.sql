-- The verdicts on the stored transactions under the default policy.
WITH offered AS (SELECT *, 50 AS threshold_pct FROM {enriched_transactions})
SELECT * FROM {rule_verdicts}
