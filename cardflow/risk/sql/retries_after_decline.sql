SELECT d.seq, d.card_id, d.amount, count(*) AS retries,
       sum(r.amount)::DECIMAL(28, 2) AS retried_amount,
       count(*) >= 2 AND max(r.amount) < d.amount AS is_split
FROM stream_ledger d
JOIN {accepted_rows} r ON r.card_id = d.card_id AND r.merchant_name = d.merchant_name
WHERE d.status = 'declined' AND d.amount > 0 AND r.amount > 0 AND r.seq > d.seq
  AND r.timestamp BETWEEN d.timestamp AND d.timestamp + INTERVAL 30 MINUTE
GROUP BY d.seq, d.card_id, d.amount
