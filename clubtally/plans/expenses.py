"""Shared-expense jobs: each reads a folder of tables and returns a result.

Functions take ``(spark, root)`` where ``root`` holds ``shared_expenses`` and
``split_users``; keyword parameters carry the usual export settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubtally.config import DEFAULT_LEDGER, LedgerSettings
from clubtally.operators import ledger, loading, models, profiling, settlement, versions
from clubtally.sources.sheets import read_table

LEDGER_AS_OF = "2024-05-31"
WINDOW_AS_OF = "2024-03-30"
BACKFILL_FIRST = "2022-01-31"
BACKFILL_LAST = "2024-12-31"
LEDGER_USER = 1


def landed_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed version of every expense, as written by the service."""
    return read_table(spark, root, "shared_expenses")


def load_shared_expenses(spark: SparkSession, root: str, fields=None) -> DataFrame:
    """Current typed row of every expense (optionally only some fields)."""
    return loading.load_shared_expenses(landed_expenses(spark, root), fields)


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "split_users")


def trailing_month_expenses(spark: SparkSession, root: str, as_of=WINDOW_AS_OF) -> DataFrame:
    return ledger.trailing_month_expenses(load_shared_expenses(spark, root, ["date"]), as_of)


def relevant_repayments(spark: SparkSession, root: str) -> DataFrame:
    return ledger.relevant_repayments(load_shared_expenses(spark, root))


def expense_user_shares(spark: SparkSession, root: str) -> DataFrame:
    return ledger.expense_user_shares(load_shared_expenses(spark, root))


def capped_latest_expenses(spark: SparkSession, root: str, as_of=LEDGER_AS_OF,
                           n: int = 60) -> DataFrame:
    expenses = load_shared_expenses(spark, root, ["date", "repayments"])
    return ledger.capped_latest_expenses(expenses, as_of, n)


def monthly_ledger_export(spark: SparkSession, root: str, as_of=LEDGER_AS_OF,
                          user_id: int = LEDGER_USER,
                          settings: LedgerSettings = DEFAULT_LEDGER) -> DataFrame:
    """One user's ledger rows for the month ending ``as_of``."""
    return ledger.monthly_ledger(load_shared_expenses(spark, root), users(spark, root),
                                 as_of, user_id, settings)


def all_users_ledger(spark: SparkSession, root: str, as_of=LEDGER_AS_OF,
                     settings: LedgerSettings = DEFAULT_LEDGER) -> DataFrame:
    """Every user's ledger rows for the month ending ``as_of``."""
    return ledger.monthly_ledger(load_shared_expenses(spark, root), users(spark, root),
                                 as_of, None, settings)


def ledger_backfill(spark: SparkSession, root: str, first=BACKFILL_FIRST, last=BACKFILL_LAST,
                    settings: LedgerSettings = DEFAULT_LEDGER) -> DataFrame:
    """Every user's ledger for every month-end export date in ``[first, last]``."""
    return ledger.ledger_backfill(load_shared_expenses(spark, root), users(spark, root),
                                  first, last, settings)


def monthly_category_spend(spark: SparkSession, root: str) -> DataFrame:
    return ledger.monthly_category_spend(ledger_backfill(spark, root))


def unmapped_categories(spark: SparkSession, root: str) -> DataFrame:
    return ledger.unmapped_categories(load_shared_expenses(spark, root, ["category"]))


def stale_ledger_months(spark: SparkSession, root: str) -> DataFrame:
    return ledger.stale_ledger_months(landed_expenses(spark, root))


def expense_versions_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every landed version of every expense with the fields that it changed."""
    return versions.expense_versions_audit(landed_expenses(spark, root))


def share_sum_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return ledger.share_sum_mismatch(load_shared_expenses(spark, root))


def pairwise_debts(spark: SparkSession, root: str) -> DataFrame:
    return settlement.pairwise_debts(load_shared_expenses(spark, root, ["repayments"]))


def user_net_position(spark: SparkSession, root: str) -> DataFrame:
    return settlement.user_net_position(load_shared_expenses(spark, root, ["repayments"]))


def expense_groups(spark: SparkSession, root: str) -> DataFrame:
    return settlement.expense_groups(load_shared_expenses(spark, root, ["repayments"]))


def settle_up_plan(spark: SparkSession, root: str) -> DataFrame:
    expenses = load_shared_expenses(spark, root, ["repayments"]).checkpoint(eager=True)
    return settlement.settle_up_plan(settlement.user_net_position(expenses),
                                     settlement.expense_groups(expenses))


def approx_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    expenses = load_shared_expenses(spark, root, ["cost", "category"]).where("cost IS NOT NULL")
    return profiling.approx_grouped_quantiles(expenses, "category_name", "cost")


def category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted bookkeeping category name for every expense."""
    return models.category_predictions(load_shared_expenses(spark, root))
