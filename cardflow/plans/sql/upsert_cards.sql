WITH newest AS (
    SELECT * EXCLUDE (seq) FROM card_updates WHERE card_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC, seq DESC) = 1
), same AS (SELECT * EXCLUDE (updated_at) FROM newest INTERSECT SELECT * FROM cards)
SELECT *, CASE WHEN card_id NOT IN (SELECT card_id FROM cards) THEN 'inserted'
               WHEN card_id IN (SELECT card_id FROM same) THEN 'unchanged'
               ELSE 'updated' END AS merge_action
FROM newest
UNION ALL
SELECT *, NULL, 'unchanged' FROM cards ANTI JOIN newest USING (card_id)
