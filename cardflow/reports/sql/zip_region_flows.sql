SELECT coalesce(left(customer_zip, 1), 'unknown') AS home_region,
       coalesce(left(merchant_zip, 1), 'unknown') AS merchant_region,
       CASE WHEN left(customer_zip, 2) = left(merchant_zip, 2) THEN 'close'
            WHEN left(customer_zip, 1) = left(merchant_zip, 1) THEN 'moderate'
            WHEN left(customer_zip, 1) <> left(merchant_zip, 1) THEN 'far'
            ELSE 'unknown' END AS distance,
       count(*) AS row_count, count(DISTINCT card_id) AS card_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM {enriched_transactions} WHERE amount IS NOT NULL GROUP BY ALL
