-- Nulls in the price sheet's required columns.
, counts AS (
    SELECT 'item' AS column_name, count(*) FILTER (WHERE item IS NULL OR item IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS n FROM price_sheet
    UNION ALL
    SELECT 'amount', count(*) FILTER (WHERE amount IS NULL OR amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) FROM price_sheet
    UNION ALL
    SELECT 'tier', count(*) FILTER (WHERE tier IS NULL OR tier IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) FROM price_sheet
)
SELECT 'price_sheet' AS table_name, column_name, n FROM counts WHERE n > 0
