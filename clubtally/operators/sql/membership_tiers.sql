-- Tier of every member for 2024: member, non-member or lapsed (null).
SELECT mb.member_id,
    CASE WHEN count(*) FILTER (WHERE year(d.paid_date) = 2024) > 0 THEN '社員'
         WHEN count(d.paid_date) = 0 THEN '非社員' END AS tier,
    count(*) FILTER (WHERE year(d.paid_date) = 2024) AS n_current,
    max(d.paid_date) AS last_paid
FROM members mb LEFT JOIN dues d ON mb.member_id = d.member_id
GROUP BY mb.member_id
