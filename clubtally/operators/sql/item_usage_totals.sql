-- Charged quantity and line count per member and item.
SELECT member_id, item, CAST(sum(qty) AS DECIMAL(24, 12)) AS qty, count(*) AS n_lines
FROM charges WHERE member_id IS NOT NULL AND item IS NOT NULL
GROUP BY member_id, item
