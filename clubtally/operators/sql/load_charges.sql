-- The loaded charge table (repeats kept).
SELECT * FROM charges
