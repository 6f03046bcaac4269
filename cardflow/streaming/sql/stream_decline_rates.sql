SELECT date_trunc('hour', timestamp) AS hour_start,
       coalesce(card_type_id::VARCHAR, 'unknown') AS card_type, count(*) AS processed,
       count(*) FILTER (status = 'declined') AS declined, declined / processed AS decline_rate
FROM stream_ledger LEFT JOIN cards USING (card_id)
WHERE timestamp IS NOT NULL
GROUP BY hour_start, card_type
