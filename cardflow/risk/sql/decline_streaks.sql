WITH numbered AS (
    SELECT *, max(seq) OVER (PARTITION BY card_id) AS final_seq,
           row_number() OVER (PARTITION BY card_id ORDER BY seq)
           - row_number() OVER (PARTITION BY card_id, status ORDER BY seq) AS run
    FROM stream_ledger
)
SELECT card_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS declines,
       sum(amount)::DECIMAL(28, 2) AS declined_amount, bool_or(seq = final_seq) AS ongoing
FROM numbered WHERE status = 'declined' GROUP BY card_id, run HAVING count(*) >= 3
