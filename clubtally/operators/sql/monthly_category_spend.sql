-- Spending per user, export month and bookkeeping category.
SELECT user_id, export_date, category, subcategory,
       CAST(sum(-amount) AS DECIMAL(28, 2)) AS spend, count(*) AS n_expenses
FROM ledger_all
WHERE expense_time >= TIMESTAMP '2022-01-01' AND expense_time < TIMESTAMP '2025-01-01'
GROUP BY user_id, export_date, category, subcategory
