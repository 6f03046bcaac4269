WITH placed AS (
    SELECT *, left(regexp_extract(location, {zip_pattern}, 1), 1) AS region
    FROM card_transactions
    WHERE transaction_type = 'purchase' AND card_id IS NOT NULL AND timestamp IS NOT NULL
), paired AS (
    SELECT seq, card_id, region, lag(seq) OVER by_time AS previous_seq,
           lag(region) OVER by_time AS previous_region,
           epoch_us(timestamp) - epoch_us(lag(timestamp) OVER by_time) AS gap
    FROM placed WHERE region <> ''
    WINDOW by_time AS (PARTITION BY card_id ORDER BY timestamp, seq)
)
SELECT * EXCLUDE (gap), gap // 1000000 AS gap_seconds
FROM paired WHERE region <> previous_region AND gap <= 3600000000
