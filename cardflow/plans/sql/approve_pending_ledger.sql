SELECT * REPLACE (if(status = 'pending', 'approved', status) AS status) FROM stream_ledger
