-- Net owed per user pair over the newest versions; positive: user_a owes.
SELECT least(from_user, to_user) AS user_a, greatest(from_user, to_user) AS user_b,
    CAST(sum(CASE WHEN from_user < to_user THEN amount ELSE -amount END) AS DECIMAL(28, 2)) AS net,
    count(*) AS n
FROM legs WHERE from_user <> to_user
GROUP BY 1, 2
