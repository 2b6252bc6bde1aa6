-- Amounts each user sends and receives, and the net.
, sides AS (
    SELECT from_user AS user_id, amount AS owes, CAST(0 AS DECIMAL(18, 2)) AS owed
    FROM legs WHERE from_user <> to_user
    UNION ALL
    SELECT to_user, CAST(0 AS DECIMAL(18, 2)), amount FROM legs WHERE from_user <> to_user
)
SELECT user_id, CAST(sum(owes) AS DECIMAL(28, 2)) AS owes, CAST(sum(owed) AS DECIMAL(28, 2)) AS owed,
    CAST(sum(owed) - sum(owes) AS DECIMAL(28, 2)) AS net, count(*) AS n_repayments
FROM sides GROUP BY user_id
