WITH opening_cards AS (FROM cards), owners AS (FROM customers),
     accepted AS MATERIALIZED (SELECT * FROM {judged_transactions} WHERE status = 'pending')
SELECT 'opening' AS base, * EXCLUDE (score_change)
FROM (WITH postings AS (FROM accepted) FROM {settled_cards})
UNION ALL
SELECT 'live', * EXCLUDE (score_change)
FROM (WITH postings AS (FROM accepted UNION ALL FROM accepted) FROM {settled_cards})
