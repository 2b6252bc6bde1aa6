-- Keys held by two or more rows of the roster, grid, dues and price sheets.
, keys AS (
    SELECT 'roster' AS table_name, [m] AS key FROM (
        SELECT CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END AS m FROM roster)
    WHERE m IS NOT NULL
    UNION ALL
    SELECT 'attendance_grid', [member_id, strftime(practice_date, '%Y-%m-%d')]
    FROM present_cells WHERE member_id IS NOT NULL
    UNION ALL
    SELECT 'dues_sheet', [m, coalesce(
        CASE WHEN regexp_matches(t, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$')
             THEN strftime(try_cast(replace(trim(t), '/', '-') AS DATE), '%Y-%m-%d') END, t)]
    FROM (SELECT CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END AS m,
                 CASE WHEN paid_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE paid_date END AS t FROM dues_sheet)
    WHERE m IS NOT NULL AND t IS NOT NULL
    UNION ALL
    SELECT 'price_sheet', [i, a, t] FROM (
        SELECT CASE WHEN item IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE item END AS i,
               CASE WHEN amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE amount END AS a,
               CASE WHEN tier IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE tier END AS t FROM price_sheet)
    WHERE i IS NOT NULL AND a IS NOT NULL AND t IS NOT NULL
)
SELECT table_name, key, count(*) AS n FROM keys GROUP BY table_name, key HAVING count(*) >= 2
