-- Charged items and attended sessions as separate usage rows.
SELECT member_id, item, 'charges' AS source, CAST(sum(qty) AS DECIMAL(24, 12)) AS qty
FROM charges WHERE member_id IS NOT NULL AND item IS NOT NULL GROUP BY member_id, item
UNION ALL
SELECT member_id, '練習費', 'attendance', CAST(count(DISTINCT practice_date) AS DECIMAL(24, 12))
FROM attendance GROUP BY member_id
