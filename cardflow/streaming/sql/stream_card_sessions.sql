WITH marked AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY card_id ORDER BY timestamp, seq)
              > INTERVAL 30 MINUTE AS opens
    FROM card_transactions
    WHERE card_id IS NOT NULL AND timestamp IS NOT NULL AND amount IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY timestamp, seq) AS number
    FROM marked
)
SELECT card_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM numbered GROUP BY card_id, number
