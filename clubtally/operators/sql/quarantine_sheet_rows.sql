-- Every sheet row a loader rejects, with the first reason that applies.
, roster_checked AS (
    SELECT r.*, t.member_id AS m, t.local_name, t.display_name AS dn, t.id_number AS idn,
           t.birthday AS b, t.phone AS ph, t.is_employee AS emp, t.competes AS comp
    FROM (SELECT row_number() OVER () AS rid, * FROM roster) r
    JOIN (SELECT row_number() OVER () AS rid, * FROM roster_text) t ON r.rid = t.rid
),
roster_reasons AS (
    SELECT *, CASE
        WHEN b <> '' AND NOT coalesce(regexp_matches(b, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$')
                 AND try_cast(replace(trim(b), '/', '-') AS DATE) IS NOT NULL, false) THEN 'bad_value'
        WHEN length(rtrim(m, ' ')) > 20 OR length(rtrim(local_name, ' ')) > 20
          OR length(rtrim(dn, ' ')) > 20 OR length(rtrim(idn, ' ')) > 20
          OR length(rtrim(ph, ' ')) > 20 OR length(rtrim(emp, ' ')) > 1
          OR length(rtrim(comp, ' ')) > 2 THEN 'too_long'
        WHEN m NOT IN (SELECT member_id FROM members) THEN 'duplicate_key'
        END AS reason
    FROM roster_checked
),
rejected AS (
    SELECT 'roster' AS sheet, reason, member_id,
           map_from_entries(list_filter([
               {'key': 'member_id', 'value': member_id}, {'key': 'local_name', 'value': r.local_name},
               {'key': 'display_name', 'value': display_name}, {'key': 'id_number', 'value': id_number},
               {'key': 'birthday', 'value': birthday}, {'key': 'phone', 'value': phone},
               {'key': 'is_employee', 'value': is_employee}, {'key': 'competes', 'value': competes}],
               lambda e: e.value IS NOT NULL)) AS cells
    FROM roster_reasons r WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'attendance_grid', 'orphan', raw_member_id,
           MAP {'member_id': raw_member_id, 'practice_date': strftime(practice_date, '%Y-%m-%d')}
    FROM (SELECT CAST(member_id AS VARCHAR) AS raw_member_id,
                 CASE WHEN member_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_id END AS m,
                 CAST(strptime(substr(session, 5), '%Y_%m_%d') AS DATE) AS practice_date, mark
          FROM (UNPIVOT (SELECT * EXCLUDE (name) FROM attendance_grid)
                ON COLUMNS('^day_') INTO NAME session VALUE mark))
    WHERE m IS NOT NULL AND mark NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND m NOT IN (SELECT member_id FROM members)
    UNION ALL
    SELECT 'dues_sheet', reason, member_id,
           map_from_entries(list_filter([{'key': 'member_id', 'value': member_id},
               {'key': 'paid_date', 'value': paid_date}], lambda e: e.value IS NOT NULL))
    FROM (SELECT d.*, CASE
              WHEN NOT coalesce((regexp_matches(t.paid_date, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$') AND try_cast(replace(trim(t.paid_date), '/', '-') AS DATE) IS NOT NULL), false) THEN 'bad_value'
              WHEN length(rtrim(t.member_id, ' ')) > 20 THEN 'too_long'
              WHEN t.member_id NOT IN (SELECT member_id FROM members) THEN 'orphan' END AS reason,
              t.member_id AS m, t.paid_date AS p
          FROM (SELECT row_number() OVER () AS rid, * FROM dues_sheet) d
          JOIN (SELECT row_number() OVER () AS rid, * FROM dues_text) t ON d.rid = t.rid)
    WHERE m IS NOT NULL AND p IS NOT NULL AND reason IS NOT NULL
    UNION ALL
    SELECT 'price_sheet', reason, NULL,
           map_from_entries(list_filter([{'key': 'item', 'value': item},
               {'key': 'amount', 'value': amount}, {'key': 'tier', 'value': tier}],
               lambda e: e.value IS NOT NULL))
    FROM (SELECT p.*, CASE
              WHEN t.amount IS NOT NULL AND NOT regexp_matches(t.amount, '^\s*[+-]?\d+\s*$') THEN 'bad_value'
              WHEN t.item IS NULL OR t.amount IS NULL OR t.tier IS NULL THEN 'missing_required'
              WHEN length(rtrim(t.item, ' ')) > 50 OR length(rtrim(t.tier, ' ')) > 20 THEN 'too_long'
              END AS reason
          FROM (SELECT row_number() OVER () AS rid, * FROM price_sheet) p
          JOIN (SELECT row_number() OVER () AS rid, * FROM price_text) t ON p.rid = t.rid)
    WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'charge_sheet', reason, member_id,
           map_from_entries(list_filter([{'key': 'local_name', 'value': local_name},
               {'key': 'member_id', 'value': member_id}, {'key': 'item', 'value': item},
               {'key': 'qty', 'value': qty}, {'key': 'update_date', 'value': update_date}],
               lambda e: e.value IS NOT NULL))
    FROM (SELECT c.*, CASE
              WHEN (t.qty IS NOT NULL AND NOT regexp_matches(t.qty, '^\s*[+-]?\d+(\.\d*)?\s*$'))
                OR (t.update_date IS NOT NULL AND NOT coalesce((regexp_matches(t.update_date, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$') AND try_cast(replace(trim(t.update_date), '/', '-') AS DATE) IS NOT NULL), false)) THEN 'bad_value'
              WHEN coalesce(length(rtrim(t.member_id, ' ')), 0) > 20
                OR coalesce(length(rtrim(t.local_name, ' ')), 0) > 50
                OR coalesce(length(rtrim(t.item, ' ')), 0) > 50 THEN 'too_long'
              WHEN t.member_id IS NOT NULL AND t.member_id NOT IN (SELECT member_id FROM members) THEN 'orphan'
              END AS reason
          FROM (SELECT row_number() OVER () AS rid, * FROM charge_sheet) c
          JOIN (SELECT row_number() OVER () AS rid, * FROM charge_text) t ON c.rid = t.rid)
    WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'payment_sheet', reason, member_id,
           map_from_entries(list_filter([{'key': 'member_id', 'value': member_id},
               {'key': 'description', 'value': description}, {'key': 'paid_amount', 'value': paid_amount},
               {'key': 'payment_date', 'value': payment_date}], lambda e: e.value IS NOT NULL))
    FROM (SELECT p.*, CASE
              WHEN (t.paid_amount IS NOT NULL AND NOT regexp_matches(t.paid_amount, '^\s*[+-]?\d+(\.\d{0,2})?\s*$'))
                OR (t.payment_date IS NOT NULL AND NOT coalesce((regexp_matches(t.payment_date, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$') AND try_cast(replace(trim(t.payment_date), '/', '-') AS DATE) IS NOT NULL), false)) THEN 'bad_value'
              WHEN coalesce(length(rtrim(t.member_id, ' ')), 0) > 20
                OR coalesce(length(rtrim(t.description, ' ')), 0) > 30 THEN 'too_long'
              WHEN t.member_id IS NOT NULL AND t.member_id NOT IN (SELECT member_id FROM members) THEN 'orphan'
              END AS reason
          FROM (SELECT row_number() OVER () AS rid, * FROM payment_sheet) p
          JOIN (SELECT row_number() OVER () AS rid, * FROM payment_text) t ON p.rid = t.rid)
    WHERE reason IS NOT NULL
)
SELECT sheet, reason, member_id, cells FROM rejected
