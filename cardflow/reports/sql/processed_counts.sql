SELECT count(*) AS processed, count(*) FILTER (status IN ('pending', 'approved')) AS accepted,
       count(*) FILTER (status = 'declined') AS declined, processed - accepted - declined AS other,
       count(DISTINCT transaction_id) AS distinct_transactions,
       count(DISTINCT card_id) AS distinct_cards,
       coalesce(sum(amount) FILTER (status IN ('pending', 'approved')), 0)::DECIMAL(28, 2)
           AS accepted_amount
FROM stream_ledger
