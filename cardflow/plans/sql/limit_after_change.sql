-- The caller's `credit_limit` after its `score_change`, in whole numbers so that ties are exact.
CASE WHEN credit_limit >= 0 AND score_change < 0 THEN (
    SELECT (millionths // 1000000
            + (millionths % 1000000 + millionths // 1000000 % 2 > 500000)::INT) * 100
    FROM (SELECT (credit_limit::DECIMAL(38, 2) * 100)::HUGEINT
                 * CASE score_change WHEN -5 THEN 95 WHEN -15 THEN 90 ELSE 85 END AS millionths)
)::DECIMAL(18, 2) ELSE credit_limit END
