WITH months AS (
    SELECT card_id, date_trunc('month', timestamp)::DATE AS month, count(*) AS row_count,
           sum(greatest(amount, 0)) AS charges, sum(least(amount, 0)) AS credits
    FROM {accepted_rows} WHERE timestamp IS NOT NULL GROUP BY ALL
), closed AS (
    SELECT *, coalesce(current_balance, 0)
              + sum(charges + credits) OVER (PARTITION BY card_id ORDER BY month) AS closing
    FROM months JOIN cards USING (card_id)
)
SELECT card_id, month, row_count, (closing - charges - credits)::DECIMAL(28, 2) AS opening_balance,
       charges::DECIMAL(28, 2) AS charges, credits::DECIMAL(28, 2) AS credits,
       closing::DECIMAL(28, 2) AS closing_balance, closing > coalesce(credit_limit, 0) AS over_limit
FROM closed
