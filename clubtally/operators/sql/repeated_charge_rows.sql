-- Charge rows that occur two or more times.
SELECT local_name, member_id, item, qty, update_date, count(*) AS copies
FROM charges GROUP BY ALL HAVING count(*) >= 2
