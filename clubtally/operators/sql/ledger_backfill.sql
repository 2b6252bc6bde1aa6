-- All users' ledgers for every month end from 2022-01-31 to 2024-12-31.
SELECT * EXCLUDE (expense_time) FROM ledger_all
WHERE expense_time >= TIMESTAMP '2022-01-01' AND expense_time < TIMESTAMP '2025-01-01'
