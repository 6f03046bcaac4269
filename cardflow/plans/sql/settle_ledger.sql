WITH opening_cards AS (FROM cards), owners AS (FROM customers), postings AS {accepted_rows}
SELECT * FROM {settled_cards}
