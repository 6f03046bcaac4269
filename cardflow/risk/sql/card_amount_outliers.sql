WITH centered AS (
    SELECT seq, card_id, amount, median(amount::DECIMAL(38, 6)) OVER card AS middle
    FROM card_transactions
    WHERE card_id IS NOT NULL AND transaction_type = 'purchase' AND amount > 0
    WINDOW card AS (PARTITION BY card_id)
    QUALIFY count(*) OVER card >= 10
), spread AS (
    SELECT *, median(abs(amount - middle)) OVER (PARTITION BY card_id) AS deviation FROM centered
)
SELECT seq, card_id, amount, middle::DOUBLE AS median_amount, deviation::DOUBLE AS median_deviation,
       (amount - middle) / deviation AS deviations
FROM spread WHERE deviation > 0 AND amount > middle + 10 * deviation
