-- Expense months with versions written on or after the month closed (UTC).
, versions AS (
    SELECT expense_id,
           date_trunc('month', CAST(try_cast(regexp_replace(date, 'Z$', '') AS TIMESTAMP) AS DATE)) AS month,
           updated_at
    FROM shared_expenses
)
SELECT CAST(month AS DATE) AS month, count(*) AS late_versions, count(DISTINCT expense_id) AS expenses
FROM versions
WHERE month IS NOT NULL
  AND updated_at >= CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY month
