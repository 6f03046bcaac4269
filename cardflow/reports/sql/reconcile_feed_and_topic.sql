WITH in_table AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM card_transactions
    WHERE transaction_id IS NOT NULL AND card_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1
), in_topic AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM {decode_messages}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1
), compared AS (
    SELECT transaction_id,
           CASE WHEN a.seq IS NULL THEN 'topic_only'
                WHEN b.seq IS NULL
                     AND a.timestamp >= (SELECT min(received_at) FROM transaction_messages)
                    THEN 'table_only'
                WHEN a.amount <> b.amount OR a.card_id <> b.card_id THEN 'values_differ'
                WHEN a.copies <> b.copies THEN 'copies_differ' END AS finding,
           coalesce(a.copies, 0) AS table_copies, coalesce(b.copies, 0) AS topic_copies,
           a.amount AS table_amount, b.amount AS topic_amount
    FROM in_table a FULL JOIN in_topic b USING (transaction_id)
)
SELECT * FROM compared WHERE finding IS NOT NULL
