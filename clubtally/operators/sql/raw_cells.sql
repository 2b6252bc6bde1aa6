-- Raw sheet cells with NA tokens as null, for the integrity checks (DuckDB).
WITH
grid_cells AS (
    SELECT grid_row, member_id AS raw_member_id,
           CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END AS member_id,
           CAST(strptime(substr(session, 5), '%Y_%m_%d') AS DATE) AS practice_date,
           mark
    FROM (UNPIVOT (SELECT row_number() OVER () AS grid_row, * EXCLUDE (name) FROM attendance_grid)
          ON COLUMNS('^day_') INTO NAME session VALUE mark)
),
present_cells AS (
    SELECT * FROM grid_cells WHERE mark NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
),
width_cells AS (
    SELECT 'roster' AS table_name, col AS column_name, val AS value, w FROM (
        SELECT unnest([
            {'col': 'member_id', 'val': member_id, 'w': 20}, {'col': 'local_name', 'val': local_name, 'w': 20},
            {'col': 'display_name', 'val': display_name, 'w': 20}, {'col': 'id_number', 'val': id_number, 'w': 20},
            {'col': 'phone', 'val': phone, 'w': 20}, {'col': 'is_employee', 'val': is_employee, 'w': 1},
            {'col': 'competes', 'val': competes, 'w': 2}], recursive := true) FROM roster)
    UNION ALL
    SELECT 'dues_sheet', 'member_id', member_id, 20 FROM dues_sheet
    UNION ALL
    SELECT 'price_sheet', col, val, w FROM (
        SELECT unnest([{'col': 'item', 'val': item, 'w': 50}, {'col': 'tier', 'val': tier, 'w': 20}],
                      recursive := true) FROM price_sheet)
    UNION ALL
    SELECT 'charge_sheet', col, val, w FROM (
        SELECT unnest([{'col': 'local_name', 'val': local_name, 'w': 50},
                       {'col': 'member_id', 'val': member_id, 'w': 20},
                       {'col': 'item', 'val': item, 'w': 50}], recursive := true) FROM charge_sheet)
    UNION ALL
    SELECT 'payment_sheet', col, val, w FROM (
        SELECT unnest([{'col': 'member_id', 'val': member_id, 'w': 20},
                       {'col': 'description', 'val': description, 'w': 30}], recursive := true)
        FROM payment_sheet)
),
typed_cells AS (
    SELECT 'roster' AS table_name, 'birthday' AS column_name, birthday AS value, 'date' AS kind FROM roster
    UNION ALL SELECT 'dues_sheet', 'paid_date', paid_date, 'date' FROM dues_sheet
    UNION ALL SELECT 'price_sheet', 'amount', amount, 'integer' FROM price_sheet
    UNION ALL SELECT 'charge_sheet', 'qty', qty, 'decimal' FROM charge_sheet
    UNION ALL SELECT 'charge_sheet', 'update_date', update_date, 'date' FROM charge_sheet
    UNION ALL SELECT 'payment_sheet', 'paid_amount', paid_amount, 'money' FROM payment_sheet
    UNION ALL SELECT 'payment_sheet', 'payment_date', payment_date, 'date' FROM payment_sheet
)
