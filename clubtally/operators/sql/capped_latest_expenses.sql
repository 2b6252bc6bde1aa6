-- Per user, the 60 newest expenses of May 2024 whose repayments name them.
, parties AS (
    SELECT DISTINCT expense_id, expense_time, user_id FROM (
        SELECT expense_id, expense_time, unnest([rep.from_user, rep.to_user]) AS user_id
        FROM (SELECT expense_id, expense_time, unnest(repayments) AS rep FROM current_expenses
              WHERE expense_time >= TIMESTAMP '2024-05-01' AND expense_time < TIMESTAMP '2024-06-01'))
    WHERE user_id IS NOT NULL
)
SELECT user_id, expense_id, CAST(rank AS INTEGER) AS rank FROM (
    SELECT user_id, expense_id,
           row_number() OVER (PARTITION BY user_id ORDER BY expense_time DESC, expense_id) AS rank
    FROM parties)
WHERE rank <= 60
