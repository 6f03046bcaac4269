SELECT card_id, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(earlier) AS window_start,
       count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM card_transactions, (VALUES (0), (5)) starts(earlier)
WHERE card_id IS NOT NULL AND timestamp IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
