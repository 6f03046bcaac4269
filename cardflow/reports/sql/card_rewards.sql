SELECT *, round(greatest(net_spend, 0) * rewards_rate, 2)::DECIMAL(28, 2) AS reward,
       reward >= annual_fee AS covers_fee
FROM (
    SELECT card_id, card_type_id, net_amount AS net_spend,
           coalesce(rewards_rate, 0)::DECIMAL(9, 4) AS rewards_rate,
           coalesce(annual_fee, 0) AS annual_fee
    FROM cards JOIN {post_card_balances} USING (card_id)
    LEFT JOIN credit_card_types USING (card_type_id)
)
