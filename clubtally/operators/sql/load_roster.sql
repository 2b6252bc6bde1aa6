-- The loaded member table.
SELECT * FROM members
