WITH RECURSIVE links AS MATERIALIZED (
    SELECT transaction_id, related_transaction_id AS parent FROM {first_rows}
), reached AS (
    SELECT transaction_id, transaction_id AS root, 0 AS depth,
           if(parent IS NULL, 'complete', 'dangling') AS state
    FROM links WHERE parent IS NULL OR parent NOT IN (SELECT transaction_id FROM links)
    UNION ALL
    SELECT links.transaction_id, root, depth + 1, state
    FROM links JOIN reached ON links.parent = reached.transaction_id
)
SELECT transaction_id, root AS root_transaction_id, depth, coalesce(state, 'loop') AS chain_state
FROM links LEFT JOIN reached USING (transaction_id)
