WITH used AS (
    SELECT card_id, timestamp::DATE AS posted_on, sum(amount) AS amount
    FROM {accepted_rows} SEMI JOIN cards USING (card_id) WHERE timestamp IS NOT NULL GROUP BY ALL
), days AS (
    SELECT month, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT date_trunc('month', posted_on)::DATE AS month FROM used)
), balances AS (
    SELECT c.card_id, month, coalesce(credit_limit, 0) AS credit_limit,
           coalesce(current_balance, 0) + coalesce(sum(amount), 0) AS balance
    FROM cards c CROSS JOIN days
    LEFT JOIN used u ON u.card_id = c.card_id AND posted_on <= day
    GROUP BY c.card_id, month, day, credit_limit, current_balance
)
SELECT card_id, month, avg(balance) AS average_balance,
       max(balance)::DECIMAL(28, 2) AS peak_balance,
       (count(*) FILTER (balance > credit_limit))::INT AS days_over_limit
FROM balances GROUP BY card_id, month
