-- One transaction per `seq` of the caller's typed `members`.
SELECT seq, max(as_integer) FILTER (name = 'transaction_id') AS transaction_id,
       max(as_integer) FILTER (name = 'card_id') AS card_id,
       max(text) FILTER (name = 'merchant_name') AS merchant_name,
       max(as_time) FILTER (name = 'timestamp') AS timestamp,
       max(as_money) FILTER (name = 'amount') AS amount,
       max(text) FILTER (name = 'location') AS location,
       max(text) FILTER (name = 'transaction_type') AS transaction_type,
       max(as_integer) FILTER (name = 'related_transaction_id') AS related_transaction_id
FROM members GROUP BY seq
