-- Each distinct message with its typed members and the reason, if any, why it can't be judged.
WITH messages AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN
                            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM transaction_messages
), cells AS (
    SELECT seq, name, nullif(json_extract_string(object, '$.' || name), '') AS text
    FROM messages, unnest(['transaction_id', 'card_id', 'merchant_name', 'timestamp', 'amount',
                           'location', 'transaction_type', 'related_transaction_id']) names(name)
), members AS {typed_cells}
SELECT *, CASE WHEN object IS NULL THEN 'not_json_object'
               WHEN transaction_id IS NULL THEN 'bad_transaction_id'
               WHEN card_id IS NULL THEN 'bad_card_id'
               WHEN amount IS NULL THEN 'bad_amount' END AS reason
FROM messages JOIN {typed_transactions} USING (seq)
