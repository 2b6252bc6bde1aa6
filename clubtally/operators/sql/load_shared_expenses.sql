-- The current typed row of every expense.
SELECT expense_id, description, cost, cost_text, expense_time, category_name,
    list_transform(repayments, lambda r: {
        'from_user': r.from_user, 'to_user': r.to_user,
        'amount': CASE WHEN regexp_matches(r.amount, '^\s*[+-]?\d+(\.\d*)?\s*$')
                       THEN CAST(trim(r.amount) AS DECIMAL(18, 2)) END}) AS repayments,
    updated_at
FROM current_expenses
