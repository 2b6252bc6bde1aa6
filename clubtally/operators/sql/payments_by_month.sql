-- Money received per calendar month.
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS n_payments,
       CAST(sum(paid_amount) AS DECIMAL(28, 2)) AS received,
       count(DISTINCT member_id) AS paying_members
FROM payments WHERE payment_date IS NOT NULL GROUP BY 1
