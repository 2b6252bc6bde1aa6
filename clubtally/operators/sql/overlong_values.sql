-- Cells longer than their declared width, in code points after rtrim.
SELECT table_name, column_name, value, CAST(length(rtrim(value, ' ')) AS INTEGER) AS n_chars
FROM width_cells WHERE value IS NOT NULL AND length(rtrim(value, ' ')) > w
