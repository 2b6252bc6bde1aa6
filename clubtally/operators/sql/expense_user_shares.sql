-- Each user's share of each expense, with payer and debtors in list order.
SELECT k.expense_id, k.user_id, arg_max(k.to_user, k.pos) AS payer,
    CAST(CASE WHEN arg_max(k.to_user, k.pos) = k.user_id THEN any_value(e.cost) - sum(k.amount)
              ELSE sum(k.amount) END AS DECIMAL(18, 2)) AS share,
    list(k.from_user ORDER BY k.pos) AS debtors, count(*) AS n_kept,
    any_value(e.expense_time) AS expense_time, any_value(e.cost_text) AS cost_text,
    any_value(e.description) AS description, any_value(e.category_name) AS category_name
FROM kept_legs k JOIN current_expenses e ON k.expense_id = e.expense_id
GROUP BY k.expense_id, k.user_id
