-- Every user's ledger rows for May 2024 (export date 2024-05-31).
SELECT * EXCLUDE (export_date, expense_time) FROM ledger_all
WHERE expense_time >= TIMESTAMP '2024-05-01' AND expense_time < TIMESTAMP '2024-06-01'
