"""Billing: tiers, usage, priced lines and the three club reports.

The shared base is ``priced_lines``: every member's usage lines joined to
their tier rows and to the price of the item in that tier.  Usage is
aggregated per member before any join, so the large charge table is reduced
with map-side combining and the joins only see one row per member and item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.config import (
    BALANCE_TYPE, DEFAULT_LABELS, MONEY_TYPE, QTY_TYPE, BillingLabels,
)
from clubtally.functions.dates import same_year
from clubtally.functions.text import round_balance

MEMBER_COLUMNS = ("member_id", "local_name", "display_name", "is_employee")


def membership_tiers(members: DataFrame, dues: DataFrame, as_of,
                     labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """Every member's tier for the year of ``as_of``.

    Member tier when a dues row falls in that calendar year, non-member when
    there is no dues row at all, otherwise null (lapsed).
    """
    per_member = dues.groupBy("member_id").agg(
        F.sum(F.when(same_year(F.col("paid_date"), as_of), 1).otherwise(0)).alias("n_current"),
        F.max("paid_date").alias("last_paid"),
        F.count("*").alias("_n"),
    )
    joined = members.select("member_id").join(per_member, "member_id", "left")
    tier = (F.when(F.col("n_current") > 0, F.lit(labels.member))
             .when(F.col("_n").isNull(), F.lit(labels.non_member)))
    return joined.select(
        "member_id", tier.alias("tier"),
        F.coalesce(F.col("n_current"), F.lit(0)).cast("bigint").alias("n_current"),
        "last_paid",
    )


def tier_rows(members: DataFrame, dues: DataFrame, as_of,
              labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """One row per member and current-year dues row, or one non-member row.

    A member with k dues rows in the year gets k member rows, each carrying
    its paid_date; one with no dues at all gets a non-member row with a null
    paid_date; a lapsed member gets none.
    """
    joined = members.select(*MEMBER_COLUMNS).join(dues.select("member_id", "paid_date"),
                                                  "member_id", "left")
    tier = (F.when(same_year(F.col("paid_date"), as_of), F.lit(labels.member))
             .when(F.col("paid_date").isNull(), F.lit(labels.non_member)))
    return joined.withColumn("tier", tier).where(F.col("tier").isNotNull())


def item_usage_totals(charges: DataFrame) -> DataFrame:
    """Charged quantity per member and item over all dates, with line counts."""
    return (charges.where(F.col("member_id").isNotNull() & F.col("item").isNotNull())
                   .groupBy("member_id", "item")
                   .agg(F.sum("qty").cast(QTY_TYPE).alias("qty"),
                        F.count("*").alias("n_lines")))


def session_counts(attendance: DataFrame) -> DataFrame:
    """Attended sessions per member, with the first and last session dates."""
    return attendance.groupBy("member_id").agg(
        F.count_distinct("practice_date").alias("sessions"),
        F.min("practice_date").alias("first_date"),
        F.max("practice_date").alias("last_date"),
    )


def member_usage(item_totals: DataFrame, sessions: DataFrame,
                 labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """Charged items and attended sessions as one bag of usage rows.

    Attendance becomes a practice-fee row of its own and is never added to a
    practice-fee charge of the same member.
    """
    charged = item_totals.select("member_id", "item", F.lit("charges").alias("source"), "qty")
    attended = sessions.select(
        "member_id", F.lit(labels.practice_item).alias("item"),
        F.lit("attendance").alias("source"), F.col("sessions").cast(QTY_TYPE).alias("qty"),
    )
    return charged.unionByName(attended)


def priced_lines(members: DataFrame, attendance: DataFrame, dues: DataFrame,
                 prices: DataFrame, charges: DataFrame | None, as_of,
                 labels: BillingLabels = DEFAULT_LABELS,
                 item_totals: DataFrame | None = None) -> DataFrame:
    """Tier rows x usage rows x the item's prices in that tier (a bag).

    ``qty_adjusted`` takes the employee's free session off practice-fee
    lines, without a floor.  Items with no price in the member's tier give
    no line; an item with two prices in a tier gives two.  Pass
    ``item_totals`` (as ``item_usage_totals`` returns) instead of
    ``charges`` when the charge totals are maintained elsewhere.
    """
    totals = item_usage_totals(charges) if item_totals is None else item_totals
    usage = member_usage(totals, session_counts(attendance), labels)
    tiers = tier_rows(members, dues, as_of, labels)
    lines = (tiers.join(usage.select("member_id", "item", "qty"), "member_id")
                  .join(prices.select("item", "tier", "amount"),
                        ["item", "tier"]))
    free = (F.col("is_employee") == labels.employee_flag) & (F.col("item") == labels.practice_item)
    qty_adjusted = F.when(free, F.col("qty") - 1).otherwise(F.col("qty")).cast(QTY_TYPE)
    return lines.select(
        *MEMBER_COLUMNS, "tier", "paid_date", "item", "qty",
        qty_adjusted.alias("qty_adjusted"), "amount",
    )


def unpriced_usage(members: DataFrame, attendance: DataFrame, dues: DataFrame,
                   prices: DataFrame, charges: DataFrame, as_of,
                   labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """Usage paired with a tier row for which no price exists (unbilled)."""
    usage = member_usage(item_usage_totals(charges), session_counts(attendance), labels)
    tiers = tier_rows(members, dues, as_of, labels)
    pairs = tiers.join(usage.select("member_id", "item", "qty"), "member_id")
    priced_keys = prices.select("item", "tier").distinct()
    return (pairs.join(priced_keys, ["item", "tier"], "left_anti")
                 .select("member_id", "tier", "item", "qty").distinct())


def expense_detail(lines: DataFrame) -> DataFrame:
    """Itemised bill: distinct lines on member, tier row, item, price, qty.

    The distinct runs on the unadjusted quantity and the dues date, which is
    then dropped, so a member with k current dues rows shows each line k
    times and equal attendance and charge practice lines show once.
    """
    keys = (*MEMBER_COLUMNS, "tier", "paid_date", "item", "amount", "qty")
    return (lines.select(*keys, "qty_adjusted").distinct()
                 .select(*MEMBER_COLUMNS, "tier", "item",
                         F.col("qty_adjusted").alias("qty"), "amount"))


def paid_totals(payments: DataFrame) -> DataFrame:
    """Money received per member, with the count and date range of payments."""
    return (payments.where(F.col("member_id").isNotNull())
                    .groupBy("member_id")
                    .agg(F.sum("paid_amount").cast(MONEY_TYPE).alias("paid_total"),
                         F.count("*").alias("n_payments"),
                         F.min("payment_date").alias("first_date"),
                         F.max("payment_date").alias("last_date")))


def account_summary(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per billed member: tier, total billed and total paid.

    The total is summed per tier row (member and dues date); rows of one
    member with equal totals merge, and the member's payments are counted
    once per merged row.  Payments are summed per member before the join.
    """
    per_row = lines.groupBy(*MEMBER_COLUMNS, "tier", "paid_date").agg(
        F.sum(F.col("qty_adjusted") * F.col("amount")).cast(QTY_TYPE).alias("total_amount"))
    merged = per_row.groupBy(*MEMBER_COLUMNS, "tier", "total_amount").agg(
        F.count("*").alias("_rows"))
    paid = (payments.where(F.col("member_id").isNotNull())
                    .groupBy("member_id").agg(F.sum("paid_amount").alias("_paid")))
    return merged.join(paid, "member_id", "left").select(
        *MEMBER_COLUMNS, "tier", "total_amount",
        (F.col("_paid") * F.col("_rows")).cast(MONEY_TYPE).alias("paid_amount"),
    )


def attendance_report(members: DataFrame, attendance: DataFrame) -> DataFrame:
    """Every member with each attended date; null date for never-attended."""
    return (members.select(*MEMBER_COLUMNS)
                   .join(attendance.select("member_id", "practice_date"), "member_id", "left")
                   .select(*MEMBER_COLUMNS, "practice_date"))


def outstanding_balances(summary: DataFrame, tolerance: int = 1, keep=()) -> DataFrame:
    """Balance owed per summary row; a debt only when strictly above tolerance.

    A null total or payment counts as 0.

    ``keep`` names extra summary columns to carry along (such as ``tier``).
    """
    keep = list(keep)
    zero = F.lit(0)
    balance = (F.coalesce("total_amount", zero) - F.coalesce("paid_amount", zero)).cast(BALANCE_TYPE)
    return summary.select(
        "member_id", "display_name", *keep, balance.alias("balance"),
    ).select(
        "member_id", "display_name", *keep, "balance",
        round_balance(F.col("balance")).alias("rounded"),
        (F.col("balance") > tolerance).alias("is_debtor"),
    )


def detail_summary_mismatch(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Members whose itemised lines do not add up to their summary total."""
    detail_totals = detail.groupBy("member_id").agg(
        F.sum(F.col("qty") * F.col("amount")).cast(BALANCE_TYPE).alias("detail_total"))
    return (summary.select("member_id", F.col("total_amount").alias("summary_total"))
                   .join(detail_totals, "member_id", "left")
                   .select("member_id", "detail_total", "summary_total",
                           (F.col("detail_total") - F.col("summary_total"))
                           .cast(BALANCE_TYPE).alias("difference"))
                   .where(F.col("difference") != 0))


def paid_but_unbilled(members: DataFrame, payments: DataFrame, summary: DataFrame) -> DataFrame:
    """Members with payments but no account-summary row."""
    paid = (payments.where(F.col("member_id").isNotNull())
                    .groupBy("member_id")
                    .agg(F.sum("paid_amount").cast(MONEY_TYPE).alias("paid_total"),
                         F.count("*").alias("n_payments")))
    return (members.select("member_id", "display_name")
                   .join(paid, "member_id")
                   .join(summary.select("member_id"), "member_id", "left_anti"))


def multi_dues_members(members: DataFrame, dues: DataFrame, as_of) -> DataFrame:
    """Members with two or more dues rows in the year of ``as_of``."""
    current = dues.where(same_year(F.col("paid_date"), as_of))
    per_member = current.groupBy("member_id").agg(
        F.count("*").alias("n_current"), F.sort_array(F.collect_list("paid_date")).alias("dates"))
    return (per_member.where(F.col("n_current") >= 2)
                      .join(members.select("member_id"), "member_id", "left_semi"))


def lapsed_members(members: DataFrame, dues: DataFrame, as_of) -> DataFrame:
    """Members whose dues all fall in other years than that of ``as_of``."""
    per_member = dues.groupBy("member_id").agg(
        F.max(F.when(same_year(F.col("paid_date"), as_of), 1).otherwise(0)).alias("_current"),
        F.max("paid_date").alias("last_paid"))
    return (members.select("member_id", "display_name")
                   .join(per_member.where(F.col("_current") == 0), "member_id")
                   .select("member_id", "display_name", "last_paid"))


def ambiguous_prices(prices: DataFrame) -> DataFrame:
    """Items with two or more distinct prices in one tier."""
    return (prices.groupBy("item", "tier")
                  .agg(F.sort_array(F.collect_set("amount")).alias("amounts"))
                  .withColumn("n", F.size("amounts").cast("bigint"))
                  .where(F.col("n") >= 2))


def negative_practice_lines(lines: DataFrame) -> DataFrame:
    """Priced lines that the free session pushes below zero (a bag)."""
    return (lines.where(F.col("qty_adjusted") < 0)
                 .select("member_id", "tier", "paid_date", "item", "qty", "qty_adjusted", "amount"))


def repeated_charge_rows(charges: DataFrame) -> DataFrame:
    """Charge rows that occur two or more times, with their copy count.

    Most rows occur once, so they are counted after the shuffle alone: a count
    before it would hold all rows of a large file in one task's memory.
    """
    cols = ("local_name", "member_id", "item", "qty", "update_date")
    return (charges.repartition(*cols).groupBy(*cols).agg(F.count("*").alias("copies"))
                   .where(F.col("copies") >= 2))


def payments_by_month(payments: DataFrame) -> DataFrame:
    """Money received per calendar month: payments, amount and paying members.

    Payments without a date are left out; payments without a member count
    towards the amount but not towards the paying members.
    """
    dated = payments.where(F.col("payment_date").isNotNull())
    return (dated.groupBy(F.trunc("payment_date", "month").alias("month"))
                 .agg(F.count("*").alias("n_payments"),
                      F.sum("paid_amount").cast("decimal(28,2)").alias("received"),
                      F.count_distinct("member_id").alias("paying_members")))
