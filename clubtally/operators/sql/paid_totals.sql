-- Money received per member.
SELECT member_id, CAST(sum(paid_amount) AS DECIMAL(18, 2)) AS paid_total, count(*) AS n_payments,
       min(payment_date) AS first_date, max(payment_date) AS last_date
FROM payments WHERE member_id IS NOT NULL GROUP BY member_id
