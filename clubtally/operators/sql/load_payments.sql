-- The loaded payment table (repeats kept).
SELECT * FROM payments
