-- Distinct members present per session.
SELECT practice_date, count(DISTINCT member_id) AS members FROM attendance GROUP BY practice_date
