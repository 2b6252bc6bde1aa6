-- User 1's ledger rows for May 2024.
SELECT * EXCLUDE (export_date, expense_time) FROM ledger_all
WHERE user_id = 1 AND expense_time >= TIMESTAMP '2024-05-01' AND expense_time < TIMESTAMP '2024-06-01'
