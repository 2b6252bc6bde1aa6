"""Loader and check behaviour on odd rows (all rows are invented)."""

import datetime as dt
from decimal import Decimal

from clubtally.operators import checks, loading
from tests.sheets import (
    CHARGE_COLS, DUES_COLS, GRID_COLS, PAYMENT_COLS, PRICE_COLS, ROSTER, ROSTER_COLS, club_sheets,
)


def _roster(spark, rows):
    return spark.createDataFrame(rows, ROSTER_COLS)


def _reasons(df):
    return sorted((r.member_id, r.reason) for r in df.collect())


def test_roster_normalises_and_rejects(spark):
    cjk20 = "甲" * 20
    rows = [
        ("A1", "NA", "Ann", None, "NA", "NULL", "1", "Y"),
        ("A2", cjk20, "Bo  ", "X", "2023-02-30", "0", "0", "N"),
        ("A3", "丙", "C" * 21, "X", "1990-1-1", "0", "0", "N"),
        ("A4", cjk20, "Dee" + " " * 30, "X", "2001/2/3", "0", "0", "N"),
        ("A5", "戊", "Eli", "X", "1990-01-01", "0", "0", "N"),
        ("A5", "戊", "Eli", "X", "1990-01-01", "0", "0", "N"),
        ("A6", "己", "Fay", "X", "1990-01-01", "0911", "0", "N"),
        ("A6", "己", "Fay", "X", "1990-01-01", "0922", "0", "N"),
        ("A7", "庚", "Gil", "X", "2023", "0", "0", "N"),
    ]
    loaded = loading.load_roster(_roster(spark, rows))
    members = {r.member_id: r for r in loaded.table.collect()}
    assert sorted(members) == ["A1", "A4", "A5"]
    assert members["A1"].local_name == "" and members["A1"].phone == ""
    assert members["A1"].birthday == dt.date(1, 1, 1)
    assert members["A4"].display_name.endswith(" ") and members["A4"].birthday == dt.date(2001, 2, 3)
    assert _reasons(loaded.rejected) == [
        ("A2", "bad_value"), ("A3", "too_long"), ("A6", "duplicate_key"), ("A6", "duplicate_key"),
        ("A7", "bad_value")]
    cells = [r.cells for r in loaded.rejected.collect() if r.member_id == "A2"][0]
    assert cells["birthday"] == "2023-02-30" and "id_number" in cells


def _members(spark):
    return loading.load_roster(_roster(spark, ROSTER)).table


def test_prices_rules(spark):
    rows = [("cap", "100", "member"), ("cap", "100", "member"), ("cap", "120", "member "),
            ("bag", None, "member"), ("pin", "12.5", "member"), ("mug", " +7 ", None),
            ("x" * 51, "1", "member")]
    loaded = loading.load_prices(spark.createDataFrame(rows, PRICE_COLS))
    assert sorted(loaded.table.collect()) == sorted([
        ("cap", 100, "member"), ("cap", 120, "member ")])
    assert sorted(r.reason for r in loaded.rejected.collect()) == [
        "bad_value", "missing_required", "missing_required", "too_long"]


def test_charges_rules(spark):
    rows = [("甲", "M1", "cake", "1,5", "2023-01-01"), ("甲", "M1", "cake", "half", None),
            ("甲", "M9", "cake", "1", None), (None, None, "cake", "1", "2023/1/5"),
            ("甲", "M1", "cake", " 0.03571428571 ", "2023-1-5"),
            ("甲", "M1", "cake", " 0.03571428571 ", "2023-1-5"), ("甲", "M1", None, "NA", "bad")]
    loaded = loading.load_charges(spark.createDataFrame(rows, CHARGE_COLS), _members(spark))
    kept = loaded.table.collect()
    assert len(kept) == 3
    assert sum(1 for r in kept if r.qty == Decimal("0.03571428571")) == 2
    assert _reasons(loaded.rejected) == [
        ("M1", "bad_value"), ("M1", "bad_value"), ("M1", "bad_value"), ("M9", "orphan")]


def test_payments_rules(spark):
    rows = [("M2", 'Cash, "late"', "1,200", None), ("M2", "ok", "450.5", "2023-09-01"),
            ("M2", "three", "450.555", None), (None, "anonymous", "10", None),
            ("M2", "d" * 31, "1", None), ("M2", "ok", "450.5", "2023-09-01")]
    loaded = loading.load_payments(spark.createDataFrame(rows, PAYMENT_COLS), _members(spark))
    assert sorted((r.member_id or "", str(r.paid_amount)) for r in loaded.table.collect()) == [
        ("", "10.00"), ("M2", "450.50"), ("M2", "450.50")]
    assert sorted(r.reason for r in loaded.rejected.collect()) == [
        "bad_value", "bad_value", "too_long"]


def test_dues_rules(spark):
    rows = [("M1", "2023/5/16"), ("M1", "2023-05-16"), ("M2", None), ("M3", "2023-02-30"),
            ("M9", "2023-01-01"), ("NA", "2023-01-01")]
    loaded = loading.load_dues(spark.createDataFrame(rows, DUES_COLS), _members(spark))
    assert loaded.table.collect() == [("M1", dt.date(2023, 5, 16))]
    assert _reasons(loaded.rejected) == [("M3", "bad_value"), ("M9", "orphan")]


def test_attendance_marks_and_orphans(spark):
    grid = [("M1", "Ada", " v", "NA", "x"), ("M1", "Ada", "V", None, None),
            ("M9", "Zed", "1", None, None), (None, "Visitor", "v", "v", "v")]
    loaded = loading.unpivot_attendance(spark.createDataFrame(grid, GRID_COLS), _members(spark))
    assert sorted(r.practice_date for r in loaded.table.collect()) == [
        dt.date(2023, 3, 4), dt.date(2023, 3, 18)]
    (orphan,) = loaded.rejected.collect()
    assert orphan.reason == "orphan" and orphan.cells == {
        "member_id": "M9", "practice_date": "2023-03-04"}


def test_attendance_of_more_sessions_than_a_number_has_bits(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(i) for i in range(130)]
    columns = ["member_id", *(f"day_{d:%Y_%m_%d}" for d in days)]
    # Made-up rows: the second repeats some of the first one's marks.
    rows = [("M1", *("v" if i in (0, 63, 64, 129) else None for i in range(130))),
            ("M1", *("x" if i in (63, 127, 128) else "" for i in range(130)))]
    loaded = loading.unpivot_attendance(spark.createDataFrame(rows, columns), _members(spark))
    assert sorted(r.practice_date for r in loaded.table.collect()) == [days[i] for i in (0, 63, 64, 127, 128, 129)]
    none = loading.unpivot_attendance(spark.createDataFrame([("M1",)], "member_id string"), _members(spark))
    assert none.table.isEmpty() and none.rejected.isEmpty() and dict(none.table.dtypes)["practice_date"] == "date"


def test_checks_report_each_bad_input(spark):
    s = club_sheets(
        spark,
        roster=ROSTER + [ROSTER[0]] + [("M8", "甲" * 20, "N" * 21, "X", "2023-02-30", "0", "0", "N")],
        payment_sheet=[("M9", "x", "5", None), (None, "y", "5", None)],
        price_sheet=[("cap", None, "member"), ("pin", "12.5", "member")],
        dues_sheet=[("M1", "2023"), ("M1", "2023-05-16"), ("M1", "2023/5/16")],
    )
    dup = {(r.table_name, tuple(r.key)): r.n for r in checks.duplicate_keys(
        s.roster, s.attendance_grid, s.dues_sheet, s.price_sheet).collect()}
    assert dup == {("roster", ("M1",)): 2, ("dues_sheet", ("M1", "2023-05-16")): 2}
    orphans = [(r.table_name, r.member_id, r.n) for r in checks.orphan_member_refs(
        s.roster, s.attendance_grid, s.dues_sheet, s.charge_sheet, s.payment_sheet).collect()]
    assert orphans == [("payment_sheet", "M9", 1)]
    missing = [(r.column_name, r.n) for r in checks.missing_required_values(s.price_sheet).collect()]
    assert missing == [("amount", 1)]
    sheets = {"roster": s.roster, "dues_sheet": s.dues_sheet, "price_sheet": s.price_sheet,
              "charge_sheet": s.charge_sheet, "payment_sheet": s.payment_sheet}
    overlong = [(r.column_name, r.n_chars) for r in checks.overlong_values(sheets).collect()]
    assert overlong == [("display_name", 21)]
    bad = sorted((r.table_name, r.value) for r in checks.uncastable_values(sheets).collect())
    assert bad == [("dues_sheet", "2023"), ("price_sheet", "12.5"), ("roster", "2023-02-30")]


def test_announcements_keep_text_and_parse_dates(spark):
    board = spark.createDataFrame(
        [(3, "2024/1/5", "  padded \n text "), (4, "NA", None), (5, "2024-02-30", "x")],
        "seq bigint, date string, text string")
    rows = loading.load_announcements(board).orderBy("seq").collect()
    assert rows[0].date == dt.date(2024, 1, 5) and rows[0].text == "  padded \n text "
    assert rows[1].date is None and rows[2].date is None


def test_csv_exports_load_like_parquet(spark, scratch):
    from clubtally.plans.books import load_books, read_sheets
    from tests.sheets import club_sheets as sheets_of, write_sheets
    parquet_root, csv_root = f"{scratch}/pq", f"{scratch}/csv"
    sheets = sheets_of(spark)
    write_sheets(sheets, parquet_root)
    for name in ("roster", "attendance_grid", "dues_sheet", "price_sheet", "charge_sheet",
                 "payment_sheet"):
        (getattr(sheets, name).coalesce(1).write.options(header="true", escape='"')
            .csv(f"{csv_root}/{name}.csv"))
    from_parquet = load_books(read_sheets(spark, parquet_root))
    from_csv = load_books(read_sheets(spark, csv_root))
    for name in ("members", "attendance", "dues", "prices", "charges", "payments"):
        assert sorted(from_csv.table(name).collect()) == sorted(from_parquet.table(name).collect())


def test_generic_key_and_reference_checks(spark):
    from clubtally.operators.checks import key_repeats, orphan_rows
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, v int")
    assert [(r.k, r.n) for r in key_repeats(df, "k").collect()] == [("a", 2)]
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in orphan_rows(df, parent, "k").collect()] == ["b"]
