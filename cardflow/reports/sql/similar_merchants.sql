WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_name) AS size
    FROM (SELECT DISTINCT merchant_name, card_id FROM card_transactions
          WHERE card_id IS NOT NULL AND merchant_name <> '')
    QUALIFY size >= 5
)
SELECT a.merchant_name AS merchant_a, b.merchant_name AS merchant_b, count(*) AS shared_cards,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.card_id = b.card_id AND a.merchant_name < b.merchant_name
GROUP BY a.merchant_name, b.merchant_name, a.size, b.size
HAVING similarity >= 0.25
