-- Items with two or more distinct prices within one tier.
SELECT item, tier, list(DISTINCT amount ORDER BY amount) AS amounts, count(DISTINCT amount) AS n
FROM prices GROUP BY item, tier HAVING count(DISTINCT amount) >= 2
