-- The six books tables loaded from the raw sheets, as CTEs (DuckDB).
-- NA tokens are null; dates must be YYYY-M-D or YYYY/M/D real days; widths
-- count code points after trailing spaces are dropped.
WITH
roster_text AS (
    SELECT
        coalesce(CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END, '') AS member_id,
        coalesce(CASE WHEN local_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE local_name END, '') AS local_name,
        coalesce(CASE WHEN display_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE display_name END, '') AS display_name,
        coalesce(CASE WHEN id_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE id_number END, '') AS id_number,
        coalesce(CASE WHEN birthday IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE birthday END, '') AS birthday,
        coalesce(CASE WHEN phone IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE phone END, '') AS phone,
        coalesce(CASE WHEN is_employee IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE is_employee END, '') AS is_employee,
        coalesce(CASE WHEN competes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE competes END, '') AS competes
    FROM roster
),
roster_ok AS (
    SELECT member_id, local_name, display_name, id_number,
        CASE WHEN birthday = '' THEN DATE '0001-01-01'
             WHEN regexp_matches(birthday, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$')
             THEN try_cast(replace(trim(birthday), '/', '-') AS DATE) END AS birthday,
        phone, is_employee, competes
    FROM roster_text
    WHERE length(rtrim(member_id, ' ')) <= 20 AND length(rtrim(local_name, ' ')) <= 20
      AND length(rtrim(display_name, ' ')) <= 20 AND length(rtrim(id_number, ' ')) <= 20
      AND length(rtrim(phone, ' ')) <= 20 AND length(rtrim(is_employee, ' ')) <= 1
      AND length(rtrim(competes, ' ')) <= 2
),
roster_distinct AS (
    SELECT DISTINCT * FROM roster_ok WHERE birthday IS NOT NULL
),
members AS (
    SELECT * FROM roster_distinct
    WHERE member_id IN (SELECT member_id FROM roster_distinct GROUP BY member_id HAVING count(*) = 1)
),
grid_long AS (
    SELECT CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END AS member_id,
           CAST(strptime(substr(session, 5), '%Y_%m_%d') AS DATE) AS practice_date,
           mark
    FROM (UNPIVOT (SELECT * EXCLUDE (name) FROM attendance_grid)
          ON COLUMNS('^day_') INTO NAME session VALUE mark)
),
attendance AS (
    SELECT DISTINCT member_id, practice_date FROM grid_long
    WHERE member_id IS NOT NULL
      AND mark NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
      AND member_id IN (SELECT member_id FROM members)
),
dues_text AS (
    SELECT CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END AS member_id,
           CASE WHEN paid_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE paid_date END AS paid_date
    FROM dues_sheet
),
dues AS (
    SELECT DISTINCT member_id, try_cast(replace(trim(paid_date), '/', '-') AS DATE) AS paid_date
    FROM dues_text
    WHERE member_id IS NOT NULL AND paid_date IS NOT NULL
      AND regexp_matches(paid_date, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$')
      AND try_cast(replace(trim(paid_date), '/', '-') AS DATE) IS NOT NULL
      AND length(rtrim(member_id, ' ')) <= 20
      AND member_id IN (SELECT member_id FROM members)
),
price_text AS (
    SELECT CASE WHEN item IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE item END AS item,
           CASE WHEN amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE amount END AS amount,
           CASE WHEN tier IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE tier END AS tier
    FROM price_sheet
),
prices AS (
    SELECT DISTINCT item, CAST(trim(amount) AS INTEGER) AS amount, tier FROM price_text
    WHERE item IS NOT NULL AND amount IS NOT NULL AND tier IS NOT NULL
      AND regexp_matches(amount, '^\s*[+-]?\d+\s*$')
      AND length(rtrim(item, ' ')) <= 50 AND length(rtrim(tier, ' ')) <= 20
),
charge_text AS (
    SELECT CASE WHEN local_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE local_name END AS local_name,
           CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END AS member_id,
           CASE WHEN item IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE item END AS item,
           CASE WHEN qty IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE qty END AS qty,
           CASE WHEN update_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE update_date END AS update_date
    FROM charge_sheet
),
charges AS (
    SELECT local_name, member_id, item, CAST(trim(qty) AS DECIMAL(24, 12)) AS qty,
           try_cast(replace(trim(update_date), '/', '-') AS DATE) AS update_date
    FROM charge_text
    WHERE (qty IS NULL OR regexp_matches(qty, '^\s*[+-]?\d+(\.\d*)?\s*$'))
      AND (update_date IS NULL OR (regexp_matches(update_date, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$')
           AND try_cast(replace(trim(update_date), '/', '-') AS DATE) IS NOT NULL))
      AND coalesce(length(rtrim(member_id, ' ')), 0) <= 20
      AND coalesce(length(rtrim(local_name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(item, ' ')), 0) <= 50
      AND (member_id IS NULL OR member_id IN (SELECT member_id FROM members))
),
payment_text AS (
    SELECT CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END AS member_id,
           CASE WHEN description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE description END AS description,
           CASE WHEN paid_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE paid_amount END AS paid_amount,
           CASE WHEN payment_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_date END AS payment_date
    FROM payment_sheet
),
payments AS (
    SELECT member_id, description, CAST(trim(paid_amount) AS DECIMAL(18, 2)) AS paid_amount,
           try_cast(replace(trim(payment_date), '/', '-') AS DATE) AS payment_date
    FROM payment_text
    WHERE (paid_amount IS NULL OR regexp_matches(paid_amount, '^\s*[+-]?\d+(\.\d{0,2})?\s*$'))
      AND (payment_date IS NULL OR (regexp_matches(payment_date, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$')
           AND try_cast(replace(trim(payment_date), '/', '-') AS DATE) IS NOT NULL))
      AND coalesce(length(rtrim(member_id, ' ')), 0) <= 20
      AND coalesce(length(rtrim(description, ' ')), 0) <= 30
      AND (member_id IS NULL OR member_id IN (SELECT member_id FROM members))
)
