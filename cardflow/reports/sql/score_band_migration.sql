SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY old_band) AS share
FROM (
    SELECT (floor(old_score / 50) * 50)::INT AS old_band,
           (floor(new_score / 50) * 50)::INT AS new_band, count(*) AS customer_count,
           coalesce(sum(total_balance), 0)::DECIMAL(28, 2) AS total_balance
    FROM {rescore_customers} LEFT JOIN {posted_totals} USING (customer_id)
    WHERE old_score IS NOT NULL GROUP BY old_band, new_band
)
