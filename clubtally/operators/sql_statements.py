"""DuckDB statements that restate what some jobs return.

Each statement runs over the raw tables registered as views under their own
names (``roster``, ``charge_sheet``, ``shared_expenses`` ...).  The test suite
compares the Spark jobs with them; bills and balances are tested by worked
examples instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Statement name -> the CTE prelude it continues.
BOOKS_STATEMENTS = (
    "load_roster", "unpivot_attendance", "load_dues", "load_prices", "load_charges",
    "load_payments", "item_usage_totals", "session_counts", "paid_totals", "membership_tiers",
    "attendance_report", "session_headcounts",
    "repeated_charge_rows", "lapsed_members", "multi_dues_members", "ambiguous_prices",
    "member_usage", "quarantine_sheet_rows",
    "payments_by_month",
)
CHECK_STATEMENTS = (
    "duplicate_keys", "orphan_member_refs", "overlong_values", "uncastable_values",
    "missing_required_values", "unusual_attendance_marks",
)
EXPENSE_STATEMENTS = (
    "pairwise_debts", "user_net_position", "relevant_repayments", "expense_user_shares",
    "unmapped_categories", "trailing_month_expenses", "capped_latest_expenses",
    "stale_ledger_months", "load_shared_expenses",
)
LEDGER_STATEMENTS = (
    "all_users_ledger", "monthly_ledger_export", "ledger_backfill", "monthly_category_spend",
    "share_sum_mismatch",
)
NOTICE_STATEMENTS = ("daily_announcement_digest", "load_announcements")
GRAPH_STATEMENTS = ("expense_groups",)
# Incremental jobs that end equal to a batch job, and that job's statement.
SAME_AS = {
    "streaming_item_usage": "item_usage_totals",
    "streaming_pair_debts": "pairwise_debts",
    "streaming_ledger": "ledger_backfill",
    "expense_snapshot_merge": "load_shared_expenses",
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """Full DuckDB statement for job ``name``."""
    name = SAME_AS.get(name, name)
    if name in BOOKS_STATEMENTS:
        return _read("books_tables") + "\n" + _read(name)
    if name in LEDGER_STATEMENTS:
        return "\n".join([_read("shared_expenses_current"), _read("ledger_rows"), _read(name)])
    if name in GRAPH_STATEMENTS:
        prelude = _read("shared_expenses_current").replace("WITH\n", "WITH RECURSIVE\n", 1)
        return prelude + "\n" + _read(name)
    if name in NOTICE_STATEMENTS:
        return "WITH unused AS (SELECT 1)\n" + _read(name)
    if name in CHECK_STATEMENTS:
        return _read("raw_cells") + "\n" + _read(name)
    if name in EXPENSE_STATEMENTS:
        return _read("shared_expenses_current") + "\n" + _read(name)
    raise KeyError(name)


def statements() -> dict[str, str]:
    names = (BOOKS_STATEMENTS + CHECK_STATEMENTS + EXPENSE_STATEMENTS
             + LEDGER_STATEMENTS + NOTICE_STATEMENTS + GRAPH_STATEMENTS)
    return {name: statement(name) for name in names + tuple(SAME_AS)}
