-- The loaded attendance table.
SELECT * FROM attendance
