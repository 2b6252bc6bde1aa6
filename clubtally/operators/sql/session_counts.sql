-- Attended sessions per member with the first and last dates.
SELECT member_id, count(DISTINCT practice_date) AS sessions,
       min(practice_date) AS first_date, max(practice_date) AS last_date
FROM attendance GROUP BY member_id
