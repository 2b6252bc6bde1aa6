-- Non-null cells that are not a valid date, integer or decimal.
SELECT table_name, column_name, value FROM typed_cells
WHERE value IS NOT NULL AND value NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
  AND NOT CASE kind
      WHEN 'date' THEN coalesce(regexp_matches(value, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$')
                       AND try_cast(replace(trim(value), '/', '-') AS DATE) IS NOT NULL, false)
      WHEN 'integer' THEN regexp_matches(value, '^\s*[+-]?\d+\s*$')
      WHEN 'decimal' THEN regexp_matches(value, '^\s*[+-]?\d+(\.\d*)?\s*$')
      ELSE regexp_matches(value, '^\s*[+-]?\d+(\.\d{0,2})?\s*$') END
