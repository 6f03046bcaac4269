WITH dated AS (
    SELECT seq, transaction_id, card_id, issue_date - timestamp::DATE AS days_early,
           timestamp::DATE - CASE WHEN regexp_full_match(expiration_date, '(0[1-9]|1[0-2])/\d\d')
               THEN last_day(make_date(2000 + expiration_date[4:5]::INT,
                                       expiration_date[1:2]::INT, 1))
           END AS days_late
    FROM card_transactions JOIN cards USING (card_id)
)
SELECT seq, transaction_id, card_id, if(days_early > 0, 'before_issue', 'after_expiry') AS finding,
       if(days_early > 0, days_early, days_late)::INT AS days_outside
FROM dated WHERE days_early > 0 OR days_late > 0
