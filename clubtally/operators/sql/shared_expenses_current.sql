-- The newest version of every landed expense and its repayment rows (DuckDB).
WITH
current_expenses AS (
    SELECT expense_id, description,
        CASE WHEN regexp_matches(cost, '^\s*[+-]?\d+(\.\d*)?\s*$')
             THEN CAST(trim(cost) AS DECIMAL(18, 2)) END AS cost,
        cost AS cost_text,
        try_cast(regexp_replace(date, 'Z$', '') AS TIMESTAMP) AS expense_time,
        category.name AS category_name,
        coalesce(repayments, []) AS repayments,
        updated_at
    FROM shared_expenses
    QUALIFY row_number() OVER (PARTITION BY expense_id ORDER BY updated_at DESC) = 1
),
repayment_rows AS (
    SELECT expense_id, cost, pos, rep.from_user AS from_user, rep.to_user AS to_user,
        CASE WHEN regexp_matches(rep.amount, '^\s*[+-]?\d+(\.\d*)?\s*$')
             THEN CAST(trim(rep.amount) AS DECIMAL(18, 2)) END AS amount
    FROM (SELECT expense_id, cost, unnest(repayments) AS rep,
                 unnest(range(len(repayments))) AS pos
          FROM current_expenses)
),
legs AS (
    SELECT * FROM repayment_rows
    WHERE from_user IS NOT NULL AND to_user IS NOT NULL AND amount IS NOT NULL
),
kept_legs AS (
    SELECT expense_id, CAST(pos AS INTEGER) AS pos, from_user AS user_id, from_user, to_user, amount
    FROM legs WHERE NOT (to_user = from_user AND coalesce(amount = cost, false))
    UNION
    SELECT expense_id, CAST(pos AS INTEGER) AS pos, to_user AS user_id, from_user, to_user, amount
    FROM legs WHERE NOT coalesce(amount = cost, false)
)
