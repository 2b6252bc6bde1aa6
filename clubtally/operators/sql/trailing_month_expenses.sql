-- Expenses in [2024-03-01, 2024-03-31): the month ending the day after 2024-03-30.
SELECT expense_id, expense_time, DATE '2024-02-29' AS window_start, DATE '2024-03-31' AS window_end
FROM current_expenses
WHERE expense_time >= TIMESTAMP '2024-02-29 00:00:00' AND expense_time < TIMESTAMP '2024-03-31 00:00:00'
