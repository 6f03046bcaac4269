WITH dates AS (
    SELECT DISTINCT card_id, merchant_name, amount, timestamp::DATE AS day FROM card_transactions
    WHERE transaction_type = 'purchase' AND amount > 0 AND card_id IS NOT NULL
      AND timestamp IS NOT NULL AND merchant_name <> ''
)
SELECT card_id, merchant_name, amount, count(*) AS charge_days, min(day) AS first_day,
       max(day) AS last_day
FROM (SELECT *,
             day - lag(day) OVER (PARTITION BY card_id, merchant_name, amount ORDER BY day)
                 AS gap
      FROM dates)
GROUP BY ALL HAVING count(*) >= 3 AND min(gap) >= 25 AND max(gap) <= 35
