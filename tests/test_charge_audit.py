"""Attendance records, owners of charges and billing coverage by worked examples with made-up people."""

from clubtally.operators import attendance, charge_audit
from clubtally.plans import club
from clubtally.plans.books import load_books
from clubtally.sources.sheets import read_table
from tests.sheets import AS_OF, LABELS, ROSTER, club_sheets


def test_attendance_record(spark):
    columns = "member_id string, name string, " + ", ".join(f"day_2023_03_0{d} string" for d in range(1, 7))
    grid = [("M1", "", "v", "Y", None, " v", None, "x"), ("M2", "", None, "v", None, None, "V", "v"), ("M2", "", None, "v", None, None, None, None),
            ("M9", "", None, None, "v", None, None, None), (None, "", "v", None, None, None, None, None)]
    sheets = club_sheets(spark)
    sheets._frames["attendance_grid"] = spark.createDataFrame(grid, columns)
    got = {r.member_id: (r.sessions, r.held, r.longest_run, r.marks)
           for r in attendance.attendance_record(sheets.attendance_grid, load_books(sheets).attendance).collect()}
    # Nobody known attended on the third day.
    assert got == {"M1": (4, 5, 3, {"Y": 2, " v": 1, "x": 1}), "M2": (3, 4, 2, {"Y": 3, "V": 1})}


def test_owners_are_found_by_unshared_names(spark):
    roster = [*ROSTER, ("M8", " 甲 ", "Abe", None, "no date", None, "0", "N"), ("M2", "乙", "Ben", None, None, None, "1", "N")]
    charges = [("乙 ", None, "cake", "1", "NA"), ("甲", "M99", "cake", "half", None), ("丙", "", "cake", "1", None), (" ", None, "x", None, None),
               (None, "m1", "x", None, None), ("乙", "M1", "cake", "1", None), ("乙 ", None, "cake", "1", "NA"), ("Abe", "M8", "x", None, None)]
    sheets = club_sheets(spark, roster=roster, charge_sheet=charges)
    got = sorted(((r.local_name, r.member_id, r.update_date, r.n_candidates, r.matched_id)
                  for r in charge_audit.charge_owner_match(sheets.charge_sheet, sheets.roster).collect()), key=str)
    assert got == sorted([("乙 ", None, None, 1, "M2")] * 2 + [("甲", "M99", None, 2, None), ("丙", None, None, 0, None), (" ", None, None, 0, None),
                                                             (None, "m1", None, 0, None)], key=str)


def test_every_charge_has_one_outcome(spark, data_dir):
    charges = [("", "M5", "cake", "1", None), ("", "M5", "cake", "2", None), ("", "M1", "cake", None, None), ("", "M2", "cake", "1", None),
               ("", "M4", "cake", "1", None), ("", None, "cake", "1", None), ("", "M1", None, "1", None), ("", "M9", "cake", "1", None),
               ("", "M9", "cake", "half", None), ("", "M1", "cake", "1", "soon"), ("", "M1", "cake ", "1", None), ("", None, "NA", None, None)]
    sheets = club_sheets(spark, charge_sheet=charges)
    b = load_books(sheets)
    got = {(r["item"], r.outcome): (r.n_rows, r.members, r.qty if r.qty is None else float(r.qty))
           for r in charge_audit.charge_billing_coverage(sheets.charge_sheet, b.members, b.dues, b.prices, AS_OF, LABELS).collect()}
    assert got == {("cake", "billed"): (3, 2, 3.0), ("cake", "no_price"): (1, 1, 1.0), ("cake", "lapsed"): (1, 1, 1.0), ("cake", "no_member"): (1, 0, 1.0),
                   (None, "no_item"): (1, 1, 1.0), ("cake", "rejected"): (3, 2, None), ("cake ", "no_price"): (1, 1, 1.0), (None, "no_member"): (1, 0, None)}
    root = f"{data_dir}/odd"
    total = club.charge_billing_coverage(spark, root).agg({"n_rows": "sum"}).first()[0]
    assert total == read_table(spark, root, "charge_sheet").count()
