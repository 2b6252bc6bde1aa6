"""Small invented sheets used by the tests, in the raw (all-text) layout.

The people, phones and ids are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from clubtally.config import BillingLabels
from clubtally.plans.books import Sheets

LABELS = BillingLabels(member="member", non_member="guest", practice_item="practice")
AS_OF = "2023-12-10"

ROSTER_COLS = "member_id string, local_name string, display_name string, id_number string, " \
              "birthday string, phone string, is_employee string, competes string"
ROSTER = [
    ("M1", "甲", "Ada", "X1", "1990/1/5", "0000000001", "1", "Y"),
    ("M2", "乙", "Ben", "X2", "1991-02-06", "0000000002", "1", "N"),
    ("M3", None, "Cy", None, None, None, "0", "N"),
    ("M4", "丁", "Di", "X4", "1993/04/08", "0000000004", "0", "Y"),
    ("M5", "戊", "Eve", "X5", "1994/05/09", "0000000005", "0", "Y"),
    ("M6", "己", "Flo O'Day", "X6", "1995/06/10", "0000000006", "1", "N"),
    ("M7", "庚", "Gus", "X7", "1996/07/11", "0000000007", "1", "N"),
]
GRID_COLS = "member_id string, name string, day_2023_03_04 string, day_2023_03_11 string, " \
            "day_2023_03_18 string"
GRID = [
    ("M1", "Ada", "v", "v", None), ("M2", "Ben", "v", "v", "v"), ("M3", None, "x", None, "v"),
    ("M4", "Di", "v", None, None), ("M5", "Eve", None, None, None), ("M6", "Flo", "NA", None, None),
    ("M7", "Gus", None, "v", "v"), (None, "Visitor", "v", None, None),
]
DUES_COLS = "member_id string, paid_date string"
DUES = [("M1", "2022-05-16"), ("M1", "2023-05-16"), ("M2", None), ("M4", "2022-05-01"),
        ("M5", "2023-01-10"), ("M5", "2023-07-10")]
PRICE_COLS = "item string, amount string, tier string"
PRICES = [("practice", "0", "member"), ("practice", "200", "guest"), ("shirt", "300", "member"),
          ("shirt", "400", "guest"), ("dinner", "1001", "member"), ("cake", "10", "member"),
          ("cake", "12", "member")]
CHARGE_COLS = "local_name string, member_id string, item string, qty string, update_date string"
CHARGES = [
    ("甲", "M1", "dinner", "0.25", "2022-08-01"), ("甲", "M1", "dinner", "0.25", "2023-08-01"),
    ("甲", "M1", "cake", "1", "2023-08-01"), ("乙", "M2", "shirt", "1", "2023-08-01"),
    ("乙", "M2", "dinner", "0.5", "2023-08-01"), ("丁", "M4", "shirt", "1", "2023-08-01"),
    ("戊", "M5", "shirt", "1", "2023-08-01"), ("庚", "M7", "practice", "2", "2023-08-01"),
]
PAYMENT_COLS = "member_id string, description string, paid_amount string, payment_date string"
PAYMENTS = [("M2", "deposit", "500", "2023-09-01"), ("M2", "balance", "299", "2023-09-02"),
            ("M3", "sessions", "450", "2023-09-01"), ("M5", "deposit", "100", "2023-09-01"),
            ("M6", "deposit", "50", "2023-09-01")]
NOTICE_COLS = "seq bigint, date string, text string"
NOTICES = [(0, "2023-12-10", "Meet at the dock"), (1, "2023-12-09", "Old news"),
           (2, "2023-12-10", "Bring water, and a hat")]


def club_sheets(spark: SparkSession, **overrides) -> Sheets:
    """The billing example's sheets; keyword arguments replace row lists."""
    def frame(name, rows, cols):
        return spark.createDataFrame(overrides.get(name, rows), cols)
    return Sheets(
        roster=frame("roster", ROSTER, ROSTER_COLS),
        attendance_grid=frame("attendance_grid", GRID, GRID_COLS),
        dues_sheet=frame("dues_sheet", DUES, DUES_COLS),
        price_sheet=frame("price_sheet", PRICES, PRICE_COLS),
        charge_sheet=frame("charge_sheet", CHARGES, CHARGE_COLS),
        payment_sheet=frame("payment_sheet", PAYMENTS, PAYMENT_COLS),
        notice_board=frame("notice_board", NOTICES, NOTICE_COLS),
    )


def write_sheets(sheets: Sheets, root: str) -> None:
    """Write the sheets as a folder of Parquet tables, as exports land."""
    for name in ("roster", "attendance_grid", "dues_sheet", "price_sheet", "charge_sheet",
                 "payment_sheet", "notice_board"):
        getattr(sheets, name).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
