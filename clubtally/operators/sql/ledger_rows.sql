-- Ledger rows of every user and expense over all dates, with export dates.
, named_legs AS (
    SELECT k.*, coalesce(nf.first_name, CAST(k.from_user AS VARCHAR)) AS from_name,
           coalesce(nt.first_name, CAST(k.to_user AS VARCHAR)) AS to_name
    FROM kept_legs k
    LEFT JOIN split_users nf ON nf.user_id = k.from_user
    LEFT JOIN split_users nt ON nt.user_id = k.to_user
),
shares AS (
    SELECT l.expense_id, l.user_id, arg_max(l.to_user, l.pos) AS payer,
           arg_max(l.to_name, l.pos) AS payer_name, list(l.from_name ORDER BY l.pos) AS debtor_names,
           sum(l.amount) AS kept, any_value(e.cost) AS cost, any_value(e.cost_text) AS cost_text,
           any_value(e.expense_time) AS expense_time, any_value(e.description) AS description,
           any_value(e.category_name) AS category_name
    FROM named_legs l JOIN current_expenses e ON l.expense_id = e.expense_id
    GROUP BY l.expense_id, l.user_id
),
ledger_all AS (
    SELECT CAST(last_day(expense_time) AS DATE) AS export_date, expense_time,
        user_id, expense_id, '錢包' AS account, 'TWD' AS currency, '支出' AS record_type,
        CASE category_name WHEN 'Dining out' THEN '飲食' WHEN 'Food and drink - Other' THEN '飲食'
             WHEN 'Taxi' THEN '交通' WHEN 'Gas/fuel' THEN '交通' WHEN 'Clothing' THEN '購物'
             WHEN 'Taxes' THEN '個人' ELSE '購物' END AS category,
        CASE category_name WHEN 'Dining out' THEN '晚餐' WHEN 'Food and drink - Other' THEN '酒類'
             WHEN 'Taxi' THEN '計程車' WHEN 'Gas/fuel' THEN '加油費' WHEN 'Clothing' THEN '衣物'
             WHEN 'Taxes' THEN '稅金' ELSE '市場' END AS subcategory,
        CAST(-(CASE WHEN payer = user_id THEN cost - kept ELSE kept END) AS DECIMAL(18, 2)) AS amount,
        0 AS fee, 0 AS discount, description AS name, '' AS merchant,
        strftime(expense_time, '%Y-%m-%d') AS date, strftime(expense_time, '%H:%M:%S') AS time,
        '' AS project,
        'Shared expense: - Original Cost: ' || cost_text || ', Paid by ' || payer_name
            || ', split by ' || array_to_string(debtor_names, '/') || '/' || payer_name AS detail,
        '' AS tags, '' AS counterparty
    FROM shares
)
