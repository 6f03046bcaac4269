SELECT table_name, count(outcome) AS records, count(*) FILTER (outcome = 'good') AS loaded,
       count(*) FILTER (outcome = 'bad') AS bad,
       count(*) FILTER (outcome = 'duplicate') AS duplicates,
       coalesce(sum(null_values) FILTER (outcome = 'good'), 0)::BIGINT AS null_values
FROM (VALUES ('customers'), ('cards'), ('credit_card_types'), ('transactions')) tables(table_name)
LEFT JOIN {checked_records} USING (table_name)
GROUP BY table_name
