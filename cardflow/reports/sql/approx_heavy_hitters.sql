SELECT kind, item, count(*) AS approx_rows
FROM (SELECT 'card' AS kind, card_id::VARCHAR AS item FROM card_transactions
      UNION ALL SELECT 'merchant', merchant_name FROM card_transactions)
WHERE item <> ''
GROUP BY kind, item
QUALIFY count(*) * 500 >= sum(count(*)) OVER (PARTITION BY kind)
