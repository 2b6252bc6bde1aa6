-- Category names that fall to the default bookkeeping category.
SELECT category_name, count(*) AS n_expenses FROM current_expenses
WHERE category_name IS NULL
   OR category_name NOT IN ('Dining out', 'Food and drink - Other', 'Taxi', 'Gas/fuel', 'Clothing', 'Taxes')
GROUP BY category_name
