WITH steps AS (
    SELECT card_id, credit_limit, NULL::TIMESTAMP AS valid_from FROM cards
    UNION ALL
    SELECT card_id, credit_limit, updated_at FROM card_updates SEMI JOIN cards USING (card_id)
    QUALIFY row_number() OVER (PARTITION BY card_id, updated_at ORDER BY seq DESC) = 1
), versions AS (
    SELECT * FROM steps
    QUALIFY valid_from IS NULL OR credit_limit IS DISTINCT FROM
            lag(credit_limit) OVER (PARTITION BY card_id ORDER BY valid_from NULLS FIRST)
)
SELECT card_id, (row_number() OVER history)::INT AS version, credit_limit, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY card_id ORDER BY valid_from NULLS FIRST)
