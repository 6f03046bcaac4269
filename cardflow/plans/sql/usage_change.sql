-- The score change for the caller's `total_balance` and `total_limit`.
CASE WHEN total_limit <= 0 THEN 15
     WHEN total_balance < 0 THEN 0
     WHEN total_balance * 10 <= total_limit THEN 15
     WHEN total_balance * 10 <= total_limit * 2 THEN 10
     WHEN total_balance * 10 <= total_limit * 3 THEN 5
     WHEN total_balance * 10 <= total_limit * 5 THEN -5
     WHEN total_balance * 10 <= total_limit * 7 THEN -15
     ELSE -25 END
