WITH opening_cards AS MATERIALIZED (SELECT * FROM {validate_cards_csv} WHERE outcome = 'good'),
owners AS MATERIALIZED {load_customers_csv},
members AS (SELECT line_id AS seq, * FROM {csv_cells} WHERE table_name = 'transactions'),
offered AS (
    SELECT t.*, 50 AS threshold_pct, coalesce(credit_limit, 0) AS credit_limit,
           coalesce(current_balance, 0) AS current_balance,
           nullif(regexp_extract(address, {zip_pattern}, 1), '') AS customer_zip,
           nullif(regexp_extract(location, {zip_pattern}, 1), '') AS merchant_zip
    FROM {typed_transactions} t
    LEFT JOIN opening_cards USING (card_id)
    LEFT JOIN owners USING (customer_id)
), ledger AS MATERIALIZED {rule_verdicts},
postings AS (SELECT * FROM ledger WHERE status = 'pending')
SELECT s.* EXCLUDE (score_change), count(*) FILTER (status = 'pending') AS approved,
       count(*) FILTER (status = 'declined') AS declined
FROM {settled_cards} s LEFT JOIN ledger USING (card_id)
GROUP BY ALL
