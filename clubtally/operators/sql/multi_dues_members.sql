-- Members with two or more dues rows in 2024.
SELECT member_id, count(*) AS n_current, list(paid_date ORDER BY paid_date) AS dates
FROM dues WHERE year(paid_date) = 2024 GROUP BY member_id HAVING count(*) >= 2
