"""Reminder messages: debtor lines, the day's announcements and the digest.

The per-debtor line table is the large output.  The digest folds it into one
message per group (``by``): lines are collected, sorted by code point and
joined in one aggregation, and the day's announcements are a one-row
aggregate attached to every group by a keyed broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.config import DEFAULT_TEMPLATE, DigestTemplate
from clubtally.functions.dates import _date
from clubtally.functions.text import message_payload, reminder_line


def debtor_reminder_lines(balances: DataFrame,
                          template: DigestTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One rendered line per debtor: ``*<name>* 須繳納 $<rounded balance>``."""
    return (balances.where(F.col("is_debtor"))
                    .select("member_id", "rounded",
                            reminder_line("display_name", "rounded", template.line_format).alias("line")))


def announcements_on(announcements: DataFrame, as_of) -> DataFrame:
    """Announcements dated ``as_of`` that have text."""
    return announcements.where((F.col("date") == _date(as_of)) & F.col("text").isNotNull())


def _ordered_text(seq_col: str = "seq", text_col: str = "text"):
    """Aggregate: texts joined by newlines in ``seq`` order."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(seq_col), F.col(text_col))))
    return F.array_join(F.transform(ordered, lambda r: r[text_col]), "\n")


def daily_announcement_digest(announcements: DataFrame) -> DataFrame:
    """Per date: the number of announcements and their texts in sheet order."""
    return (announcements.where(F.col("date").isNotNull() & F.col("text").isNotNull())
                         .groupBy("date")
                         .agg(F.count("*").alias("n"), _ordered_text().alias("text")))


def reminder_digest(balances: DataFrame, announcements: DataFrame, as_of,
                    template: DigestTemplate = DEFAULT_TEMPLATE, by=()) -> DataFrame:
    """The day's outbox message per group of ``by`` columns.

    ``balances`` has ``display_name``, ``rounded``, ``is_debtor`` and the
    ``by`` columns.  With at least ``min_debtors`` debtors in a group the
    message is a reminder (greeting, sorted lines, footer, then any
    announcements); otherwise it is the announcements alone, or nothing.
    """
    by = list(by)
    line = reminder_line("display_name", "rounded", template.line_format)
    rendered = balances.select(*by, F.when(F.col("is_debtor"), line).alias("line"))
    folded = rendered.groupBy(*by).agg(
        F.count("line").alias("_debtors"),
        F.array_join(F.array_sort(F.collect_list("line")), "\n").alias("_lines"))
    announce = (announcements_on(announcements, as_of)
                .agg(_ordered_text().alias("_announce"))
                .withColumn("_k", F.lit(1)))
    # The announcement side is a global aggregate: exactly one row.
    joined = folded.withColumn("_k", F.lit(1)).join(F.broadcast(announce), "_k").drop("_k")
    debtors = F.coalesce(F.col("_debtors"), F.lit(0))
    has_announce = F.col("_announce") != ""
    heading = F.lit(template.announcement_heading + "\n")
    reminder_text = F.concat(
        F.lit(template.greeting), F.col("_lines"), F.lit(template.footer),
        F.when(has_announce, F.concat(heading, F.col("_announce"))).otherwise(F.lit("")),
    )
    announce_text = F.concat(heading, F.lit(" "), F.col("_announce"))
    kind = (F.when(debtors >= template.min_debtors, F.lit("reminder"))
             .when(has_announce, F.lit("announcement")))
    text = (F.when(debtors >= template.min_debtors, reminder_text)
             .when(has_announce, announce_text))
    out = joined.select(*by, kind.alias("kind"), text.alias("text")).where(F.col("kind").isNotNull())
    return out.withColumn("payload", message_payload("text"))
