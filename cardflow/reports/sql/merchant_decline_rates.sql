SELECT lower(trim(merchant_name, ' ')) AS merchant, count(*) AS attempts,
       count(DISTINCT card_id) AS card_count, count(*) FILTER (status = 'declined') AS declined,
       declined / attempts AS decline_rate,
       sum(if(status IN ('pending', 'approved'), greatest(amount, 0), 0))::DECIMAL(28, 2)
           AS charges,
       sum(if(status IN ('pending', 'approved'), least(amount, 0), 0))::DECIMAL(28, 2) AS credits
FROM stream_ledger WHERE merchant <> '' GROUP BY merchant
