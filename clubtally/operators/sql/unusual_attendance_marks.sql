-- Marks other than 'v' with their cell and member counts.
SELECT mark, count(*) AS cells, count(DISTINCT raw_member_id) AS members
FROM grid_cells WHERE mark <> 'v' GROUP BY mark
