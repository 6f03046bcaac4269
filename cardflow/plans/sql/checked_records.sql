-- Every master record of the drop, with its cells by name and what a load does to it.
WITH layouts(table_name, names, kinds) AS (VALUES
    ('customers',
     ['customer_id', 'name', 'phone_number', 'address', 'email', 'credit_score', 'annual_income'],
     ['key', 'text', 'text', 'text', 'text', 'score', 'money']),
    ('cards',
     ['card_id', 'customer_id', 'card_type_id', 'card_number', 'expiration_date', 'credit_limit',
      'current_balance', 'issue_date'],
     ['key', 'id', 'id', 'text', 'text', 'money', 'money', 'date']),
    ('credit_card_types',
     ['card_type_id', 'name', 'credit_score_min', 'credit_score_max', 'credit_limit_min',
      'credit_limit_max', 'annual_fee', 'rewards_rate'],
     ['key', 'text', 'score', 'score', 'money', 'money', 'money', 'rate'])
), expected AS (
    SELECT table_name, unnest(names) AS name, unnest(kinds) AS kind,
           generate_subscripts(names, 1) AS position
    FROM layouts
), found AS MATERIALIZED (FROM {csv_cells}), checked AS (
    SELECT table_name, file_name, line_id, max(as_integer) FILTER (kind = 'key') AS id,
           count(*) - count(text) AS null_values,
           map_from_entries(list((name, struct_pack(text, as_integer, as_money, as_date)))) AS cell,
           arg_min(name, position) FILTER (CASE kind
               WHEN 'key' THEN as_integer IS NULL
               ELSE text IS NOT NULL AND CASE kind
                   WHEN 'id' THEN as_integer IS NULL
                   WHEN 'score' THEN try_cast(as_integer AS INT) IS NULL
                   WHEN 'money' THEN as_money IS NULL
                   WHEN 'rate' THEN as_rate IS NULL
                   WHEN 'date' THEN as_date IS NULL END END) AS bad_column
    FROM (SELECT DISTINCT table_name, file_name, line_id FROM found)
    JOIN expected USING (table_name)
    LEFT JOIN found USING (table_name, file_name, line_id, name)
    GROUP BY table_name, file_name, line_id
)
SELECT *, CASE WHEN bad_column IS NOT NULL THEN 'bad'
               WHEN line_id > min(line_id) OVER (PARTITION BY table_name, id, bad_column)
                   THEN 'duplicate'
               ELSE 'good' END AS outcome
FROM checked
