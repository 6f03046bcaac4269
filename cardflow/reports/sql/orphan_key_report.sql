WITH children AS (
    SELECT 1 AS link, customer_id AS key FROM cards
    UNION ALL SELECT 2, customer_id FROM customer_updates
    UNION ALL SELECT 3, card_type_id FROM cards
    UNION ALL SELECT 4, card_id FROM card_transactions
    UNION ALL SELECT 5, card_id FROM stream_ledger
    UNION ALL SELECT 6, card_id FROM card_updates
    UNION ALL SELECT 7, related_transaction_id FROM card_transactions
), parents AS (
    SELECT unnest([1, 2]) AS link, customer_id AS key FROM customers
    UNION SELECT 3, card_type_id FROM credit_card_types
    UNION SELECT unnest([4, 5, 6]), card_id FROM cards
    UNION SELECT 7, transaction_id FROM card_transactions
), links(link, child_table, child_column) AS (VALUES
    (1, 'cards', 'customer_id'), (2, 'customer_updates', 'customer_id'),
    (3, 'cards', 'card_type_id'), (4, 'card_transactions', 'card_id'),
    (5, 'stream_ledger', 'card_id'), (6, 'card_updates', 'card_id'),
    (7, 'card_transactions', 'related_transaction_id')
)
SELECT child_table, child_column, count(c.link) AS child_rows,
       count(c.link) - count(c.key) AS null_rows, count(c.key) - count(p.key) AS orphan_rows,
       count(DISTINCT c.key) - count(DISTINCT p.key) AS orphan_keys
FROM links
LEFT JOIN children c ON c.link = links.link
LEFT JOIN parents p ON p.link = c.link AND p.key = c.key
GROUP BY child_table, child_column
