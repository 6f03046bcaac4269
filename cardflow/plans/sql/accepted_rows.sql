-- The stored ledger's rows that move a balance.
SELECT * FROM stream_ledger WHERE status IN ('pending', 'approved')
