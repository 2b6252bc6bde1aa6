-- Members whose dues all fall in years other than 2024.
SELECT mb.member_id, mb.display_name, max(d.paid_date) AS last_paid
FROM members mb JOIN dues d ON mb.member_id = d.member_id
GROUP BY mb.member_id, mb.display_name
HAVING count(*) FILTER (WHERE year(d.paid_date) = 2024) = 0
