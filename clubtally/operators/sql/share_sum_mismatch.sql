-- Expenses whose users' shares do not add up to the cost.
, per_expense AS (
    SELECT expense_id, CAST(sum(share) AS DECIMAL(28, 2)) AS shares_total, any_value(cost) AS cost,
           bool_or(share IS NULL) AS null_share
    FROM (SELECT expense_id, CASE WHEN payer = user_id THEN cost - kept ELSE kept END AS share, cost
          FROM shares)
    GROUP BY expense_id
)
SELECT expense_id, shares_total, cost, CAST(shares_total - cost AS DECIMAL(28, 2)) AS difference
FROM per_expense
WHERE shares_total - cost <> 0 OR cost IS NULL OR null_share
