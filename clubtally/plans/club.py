"""Club books jobs: each reads a folder of sheet tables and returns a result.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
the raw tables, plus keyword parameters with the club's usual settings
(``as_of`` is the billing run date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubtally.config import DEFAULT_LABELS, DEFAULT_TEMPLATE, BillingLabels, DigestTemplate
from clubtally.operators import attendance as records
from clubtally.operators import billing, charge_audit, checks, loading, profiling, receivables, reminders
from clubtally.plans.books import books_from, read_sheets
from clubtally.sources.sheets import read_sheet

BILLING_AS_OF = "2024-12-10"
HISTORY_FIRST, HISTORY_LAST = "2022-01-31", "2024-12-31"


def _books(spark, root):
    return books_from(spark, root)


# Loaders ---------------------------------------------------------------

def load_roster(spark: SparkSession, root: str) -> DataFrame:
    """Typed member table, one row per member."""
    return loading.load_roster(read_sheet(spark, root, "roster")).table


def unpivot_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance as one row per member and practice date."""
    return _books(spark, root).attendance


def load_dues(spark: SparkSession, root: str) -> DataFrame:
    return _books(spark, root).dues


def load_prices(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_prices(read_sheet(spark, root, "price_sheet")).table


def load_charges(spark: SparkSession, root: str) -> DataFrame:
    return _books(spark, root).charges


def load_payments(spark: SparkSession, root: str) -> DataFrame:
    return _books(spark, root).payments


def load_announcements(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_announcements(read_sheet(spark, root, "notice_board"))


def quarantine_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected sheet row with the reason it was rejected."""
    return _books(spark, root).quarantine


# Billing ---------------------------------------------------------------

def membership_tiers(spark: SparkSession, root: str, as_of=BILLING_AS_OF,
                     labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    b = _books(spark, root)
    return billing.membership_tiers(b.members, b.dues, as_of, labels)


def session_counts(spark: SparkSession, root: str) -> DataFrame:
    return billing.session_counts(_books(spark, root).attendance)


def _charge_totals(b) -> DataFrame:
    """Charged quantities per member and item, summed before the members are looked up."""
    return billing.item_usage_totals(b.unchecked("charges")).join(
        b.members.select("member_id"), "member_id", "left_semi")


def item_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    return _charge_totals(_books(spark, root))


def member_usage(spark: SparkSession, root: str, labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    b = _books(spark, root)
    return billing.member_usage(_charge_totals(b),
                                billing.session_counts(b.attendance), labels)


def paid_totals(spark: SparkSession, root: str) -> DataFrame:
    b = _books(spark, root)
    return billing.paid_totals(b.unchecked("payments")).join(b.members.select("member_id"), "member_id", "left_semi")


def payments_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The treasurer's monthly view of money received."""
    return billing.payments_by_month(_books(spark, root).payments)


def _lines(b, as_of, labels):
    return billing.priced_lines(b.members, b.attendance, b.dues, b.prices, b.unchecked("charges"), as_of, labels)


def priced_lines(spark: SparkSession, root: str, as_of=BILLING_AS_OF,
                 labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    return _lines(_books(spark, root), as_of, labels)


def expense_detail(spark: SparkSession, root: str, as_of=BILLING_AS_OF,
                   labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    return billing.expense_detail(_lines(_books(spark, root), as_of, labels))


def _summary(b, as_of, labels):
    return billing.account_summary(_lines(b, as_of, labels), b.unchecked("payments"))


def account_summary(spark: SparkSession, root: str, as_of=BILLING_AS_OF,
                    labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """The flagship report: tier, total billed and total paid per member."""
    return _summary(_books(spark, root), as_of, labels)


def attendance_report(spark: SparkSession, root: str) -> DataFrame:
    b = _books(spark, root)
    return billing.attendance_report(b.members, b.attendance)


def outstanding_balances(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    return billing.outstanding_balances(_summary(_books(spark, root), as_of, DEFAULT_LABELS))


def debtor_reminder_lines(spark: SparkSession, root: str, as_of=BILLING_AS_OF,
                          template: DigestTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    balances = outstanding_balances(spark, root, as_of)
    return reminders.debtor_reminder_lines(balances, template)


def daily_announcement_digest(spark: SparkSession, root: str) -> DataFrame:
    return reminders.daily_announcement_digest(load_announcements(spark, root))


def reminder_digest(spark: SparkSession, root: str, as_of=BILLING_AS_OF,
                    template: DigestTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """The day's outbox row: reminders for debtors plus the announcements."""
    balances = outstanding_balances(spark, root, as_of)
    return reminders.reminder_digest(balances, load_announcements(spark, root), as_of, template)


def digest_by_tier(spark: SparkSession, root: str, as_of=BILLING_AS_OF,
                   template: DigestTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One reminder message per membership tier instead of one for everybody."""
    summary = _summary(_books(spark, root), as_of, DEFAULT_LABELS)
    balances = billing.outstanding_balances(summary, keep=("tier",))
    return reminders.reminder_digest(balances, load_announcements(spark, root), as_of,
                                     template, by=("tier",))


def unpriced_charge_lines(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    b = _books(spark, root)
    return billing.unpriced_usage(b.members, b.attendance, b.dues, b.prices, b.unchecked("charges"), as_of)


def ambiguous_prices(spark: SparkSession, root: str) -> DataFrame:
    return billing.ambiguous_prices(load_prices(spark, root))


def negative_practice_lines(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    return billing.negative_practice_lines(_lines(_books(spark, root), as_of, DEFAULT_LABELS))


def detail_summary_mismatch(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    b = _books(spark, root)
    lines = _lines(b, as_of, DEFAULT_LABELS)
    return billing.detail_summary_mismatch(billing.expense_detail(lines),
                                           billing.account_summary(lines, b.unchecked("payments")))


def paid_but_unbilled(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    b = _books(spark, root)
    return billing.paid_but_unbilled(b.members, b.unchecked("payments"), _summary(b, as_of, DEFAULT_LABELS))


def multi_dues_members(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    b = _books(spark, root)
    return billing.multi_dues_members(b.members, b.dues, as_of)


def lapsed_members(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    b = _books(spark, root)
    return billing.lapsed_members(b.members, b.dues, as_of)


def repeated_charge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Charge rows entered more than once; only these are checked against the members."""
    b = _books(spark, root)
    repeated = billing.repeated_charge_rows(b.unchecked("charges"))
    members = b.members.select(F.col("member_id").alias("_known"))
    return repeated.join(members, F.col("member_id") == F.col("_known"), "left").where("member_id IS NULL OR _known IS NOT NULL").drop("_known")


# Receivables -------------------------------------------------------------

def billing_run_history(spark: SparkSession, root: str, first=HISTORY_FIRST, last=HISTORY_LAST,
                        labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """Each member's tier, totals and balance in the billing run of every month end."""
    b = _books(spark, root)
    return receivables.billing_run_history(b.members, b.attendance, b.dues, b.prices, b.unchecked("charges"),
                                           b.unchecked("payments"), first, last, labels)


def receivables_rollforward(spark: SparkSession, root: str, first=HISTORY_FIRST, last=HISTORY_LAST) -> DataFrame:
    """How the total owed moved from one month-end run to the next."""
    return receivables.receivables_rollforward(billing_run_history(spark, root, first, last), first, last)


def receivables_aging(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    """Every debtor's balance by the age of the usage that it stems from."""
    b = _books(spark, root)
    owed = billing.outstanding_balances(_summary(b, as_of, DEFAULT_LABELS), keep=("tier",))
    return receivables.receivables_aging(owed.where("is_debtor"), b.attendance, b.unchecked("charges"), b.prices, as_of)


def member_statement(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    """Itemised usage, payments and balance of every billed member."""
    b = _books(spark, root)
    return receivables.member_statement(b.members, b.attendance, b.dues, b.prices, b.unchecked("charges"), b.unchecked("payments"), as_of)


def charge_owner_match(spark: SparkSession, root: str) -> DataFrame:
    """Whom charges without a valid member id belong to, by name."""
    s = read_sheets(spark, root)
    return charge_audit.charge_owner_match(s.charge_sheet, s.roster)


def charge_billing_coverage(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    """How many charge rows of each item reach a bill, and why the others don't."""
    b = _books(spark, root)
    return charge_audit.charge_billing_coverage(read_sheet(spark, root, "charge_sheet"), b.members, b.dues, b.prices, as_of)


# Integrity checks on the raw sheets -------------------------------------

def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    s = read_sheets(spark, root)
    return checks.duplicate_keys(s.roster, s.attendance_grid, s.dues_sheet, s.price_sheet)


def orphan_member_refs(spark: SparkSession, root: str) -> DataFrame:
    s = read_sheets(spark, root)
    return checks.orphan_member_refs(s.roster, s.attendance_grid, s.dues_sheet,
                                     s.charge_sheet, s.payment_sheet)


def missing_required_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.missing_required_values(read_sheet(spark, root, "price_sheet"))


def overlong_values(spark: SparkSession, root: str) -> DataFrame:
    s = read_sheets(spark, root)
    return checks.overlong_values({
        "roster": s.roster, "dues_sheet": s.dues_sheet, "price_sheet": s.price_sheet,
        "charge_sheet": s.charge_sheet, "payment_sheet": s.payment_sheet,
    })


def uncastable_values(spark: SparkSession, root: str) -> DataFrame:
    s = read_sheets(spark, root)
    return checks.uncastable_values({
        "roster": s.roster, "dues_sheet": s.dues_sheet, "price_sheet": s.price_sheet,
        "charge_sheet": s.charge_sheet, "payment_sheet": s.payment_sheet,
    })


# Attendance profiles ------------------------------------------------------

def session_headcounts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.session_headcounts(_books(spark, root).attendance)


def attendance_record(spark: SparkSession, root: str) -> DataFrame:
    """Sessions attended and held, longest run and marks of each member."""
    return records.attendance_record(read_sheet(spark, root, "attendance_grid"), _books(spark, root).attendance.checkpoint())


def unusual_attendance_marks(spark: SparkSession, root: str) -> DataFrame:
    return profiling.unusual_attendance_marks(read_sheet(spark, root, "attendance_grid"))


def approx_monthly_attendees(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_monthly_attendees(_books(spark, root).attendance)


def approx_balance_quantiles(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    balances = outstanding_balances(spark, root, as_of)
    return profiling.approx_quantiles_long(balances, "balance", (0.5, 0.9, 0.99),
                                           value_name="balance_estimate")


def debtor_risk_model(spark: SparkSession, root: str, first=HISTORY_FIRST, last=HISTORY_LAST) -> DataFrame:
    """Each billed member's risk of owing money at the run after ``last``.

    Learned from how earlier month-end runs turned out one run later.
    """
    from clubtally.operators import models
    # The features read the history twice.
    features = models.run_features(billing_run_history(spark, root, first, last).checkpoint()).checkpoint()
    model = models.train_debtor_risk(features)
    return models.score_debtor_risk(model, features.where(F.col("run_date") == F.lit(last).cast("date")))
