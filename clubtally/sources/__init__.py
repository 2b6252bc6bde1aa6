"""Readers for the club's sheets and landed expense records, and writers."""

from clubtally.sources.sheets import (
    SHEET_NAMES, read_sheet, read_table, scan_sheet, scan_typed_csv,
    scan_shared_expenses, SHARED_EXPENSE_SCHEMA,
)

__all__ = [
    "SHEET_NAMES", "SHARED_EXPENSE_SCHEMA",
     "read_sheet",
    "read_table", "scan_sheet", "scan_shared_expenses", "scan_typed_csv",
]
