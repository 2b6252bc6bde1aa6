-- Member ids used by other sheets that no roster row holds.
, refs AS (
    SELECT 'attendance_grid' AS table_name, member_id
    FROM (SELECT DISTINCT grid_row, member_id FROM present_cells)
    UNION ALL
    SELECT 'dues_sheet', m FROM (
        SELECT CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END AS m,
               CASE WHEN paid_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE paid_date END AS t FROM dues_sheet)
    WHERE t IS NOT NULL
    UNION ALL
    SELECT 'charge_sheet', CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END FROM charge_sheet
    UNION ALL
    SELECT 'payment_sheet', CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END FROM payment_sheet
)
SELECT table_name, member_id, count(*) AS n FROM refs
WHERE member_id IS NOT NULL
  AND member_id NOT IN (SELECT member_id FROM roster WHERE member_id IS NOT NULL)
GROUP BY table_name, member_id
