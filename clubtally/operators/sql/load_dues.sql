-- The loaded dues table.
SELECT * FROM dues
