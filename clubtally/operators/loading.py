"""Loaders: raw sheet tabs to typed books tables, plus rejected rows.

Each loader returns a ``Loaded`` pair: the typed table and the rows it
rejects, in the quarantine layout ``(sheet, reason, member_id, cells)``.
A rejected row carries the first reason that applies, in the order
``bad_value``, ``missing_required``, ``too_long``, ``orphan``,
``duplicate_key``.  Nothing is collected to the driver: both outputs are
lazy plans over the same scan.  A job that needs both can pass
``materialize`` (for example a reliable checkpoint) so that the sheet is
parsed and checked once and both outputs read the flagged rows.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubtally.config import (
    MONEY_TYPE, QTY_TYPE, ROSTER_COLUMNS, SHEET_WIDTHS, UNKNOWN_BIRTHDAY,
)
from clubtally.functions.dates import parse_service_time
from clubtally.functions.parsing import (
    DECIMAL_PATTERN, MONEY_PATTERN, NA_SQL, char_length_sql, na_to_null, na_to_null_sql, normalize_birthday,
    parse_date, parse_decimal, parse_integer, quoted,
)
from clubtally.functions.text import raw_cells

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("sheet", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
])

SESSION_COLUMN = re.compile(r"^day_(\d{4})_(\d{2})_(\d{2})$")


@dataclass
class Loaded:
    """A typed table and the raw rows its loader rejected."""

    table: DataFrame
    rejected: DataFrame


def _same(df: DataFrame) -> DataFrame:
    return df


def _first_reason(*rules: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def _too_long(sheet: str, cols) -> Column:
    """True when any of the named text columns exceeds its declared width."""
    widths = SHEET_WIDTHS.get(sheet, {})
    tests = [f"coalesce({char_length_sql(quoted(c))} > {w}, false)"
             for c, w in widths.items() if c in cols]
    return F.expr(" OR ".join(tests)) if tests else F.lit(False)


def _quarantine(df: DataFrame, sheet: str) -> DataFrame:
    return df.select(
        F.lit(sheet).alias("sheet"), F.col("_reason").alias("reason"),
        F.col("_raw_member_id").alias("member_id"), F.col("_cells").alias("cells"),
    )


def _with_raw(df: DataFrame, columns) -> DataFrame:
    """Text view of the sheet plus the raw cells kept for the quarantine."""
    types = dict(df.dtypes)
    text = df.selectExpr(*[
        quoted(c) if types.get(c) == "string" else f"CAST({quoted(c)} AS STRING) AS {quoted(c)}"
        for c in columns])
    raw_id = "member_id" if "member_id" in columns else "CAST(NULL AS STRING)"
    return text.select("*", raw_cells(columns).alias("_cells"), F.expr(raw_id).alias("_raw_member_id"))


def _known_members(df: DataFrame, member_col: Column, members: DataFrame) -> DataFrame:
    """Add ``_known``: whether the non-null member id is a loaded member.

    One member can have a large share of all rows, so a task holds its member
    keys alone and lets the rows pass; a sort would hold the rows.
    """
    keys = members.select(F.col("member_id").alias("_mk")).withColumn("_known", F.lit(True)).hint("shuffle_hash")
    return (df.join(keys, member_col == keys["_mk"], "left")
              .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
              .drop("_mk"))


def load_roster(sheet: DataFrame) -> Loaded:
    """Member sheet to the ``members`` table, one row per member_id.

    NA tokens become null and every null becomes empty text.  A blank
    birthday becomes 0001-01-01; other birthdays must be real dates.  Values
    over their width are rejected.  Identical rows count once; every row of
    a member_id that still has differing rows is rejected.
    """
    df = _with_raw(sheet, ROSTER_COLUMNS)
    text = df.selectExpr(
        *[f"coalesce({na_to_null_sql(quoted(c))}, '') AS {quoted(c)}" for c in ROSTER_COLUMNS],
        "_cells", "_raw_member_id")
    typed = text.withColumn("birthday", normalize_birthday("birthday", UNKNOWN_BIRTHDAY))
    width_cols = [c for c in ROSTER_COLUMNS if c != "birthday"]
    typed = typed.withColumn("_reason", _first_reason(
        (F.col("birthday").isNull(), "bad_value"),
        (_too_long("roster", width_cols), "too_long"),
    ))
    kept = typed.where(F.col("_reason").isNull())
    row = F.struct(*[F.col(c) for c in ROSTER_COLUMNS])
    # One aggregation per member_id: a member is loaded when all of its rows
    # are identical (smallest row equals largest row).
    per_member = kept.groupBy("member_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    members = per_member.where(F.col("lo") == F.col("hi")).select("lo.*")
    conflicting = per_member.where(F.col("lo") != F.col("hi")).select("member_id")
    duplicates = (kept.join(conflicting, "member_id", "left_semi")
                      .withColumn("_reason", F.lit("duplicate_key")))
    rejected = _quarantine(typed.where(F.col("_reason").isNotNull()), "roster").unionByName(
        _quarantine(duplicates, "roster"))
    return Loaded(members, rejected)


def session_columns(grid: DataFrame) -> list[tuple[str, dt.date]]:
    """Session columns of the attendance grid and their dates, from the schema."""
    found = []
    for name in grid.columns:
        m = SESSION_COLUMN.match(name)
        if m:
            found.append((name, dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))))
    return found


def grid_cells(grid: DataFrame, na_marks_absent: bool = True) -> DataFrame:
    """Long form of the grid: one row per (grid row, session) with a mark.

    ``member_id`` has NA tokens nulled; ``mark`` is the raw cell, and with
    ``na_marks_absent`` cells holding an NA token are dropped as absent.
    The session cells become one array exploded with its positions (a
    single narrow generator; no data moves between tasks), and a position
    indexes the array of session dates read from the column names.
    """
    sessions = session_columns(grid)
    if not sessions:
        schema = "member_id string, raw_member_id string, practice_date date, mark string"
        return grid.sparkSession.createDataFrame([], schema)
    types = dict(grid.dtypes)
    marks = ", ".join(quoted(c) if types[c] == "string" else f"CAST({quoted(c)} AS STRING)"
                      for c, _ in sessions)
    dates = ", ".join(f"DATE'{d.isoformat()}'" for _, d in sessions)
    long = grid.selectExpr("CAST(member_id AS STRING) AS raw_member_id",
                           f"posexplode(array({marks})) AS (_pos, mark)")
    present = na_to_null("mark") if na_marks_absent else F.col("mark")
    return long.where(present.isNotNull()).select(
        na_to_null("raw_member_id").alias("member_id"), "raw_member_id",
        F.expr(f"element_at(array({dates}), _pos + 1)").alias("practice_date"), "mark")


def marked_sessions(grid: DataFrame) -> DataFrame:
    """Each grid row with a member_id as ``member_id, raw_member_id`` and the sessions that it marks.

    Session number ``i`` is bit ``i % 64`` of the column ``_marks<i // 64>``.
    """
    names = [quoted(name) for name, _ in session_columns(grid)]
    bit = f"(m, i) -> CASE WHEN m IS NULL OR m IN ({NA_SQL}) THEN 0L ELSE shiftleft(1L, i) END"
    marks = []
    for at in range(0, max(len(names), 1), 64):
        cells = ", ".join(f"CAST({c} AS STRING)" for c in names[at : at + 64])
        marks.append(f"aggregate(transform(CAST(array({cells}) AS ARRAY<STRING>), {bit}), 0L, (a, b) -> a | b) AS _marks{at // 64}")
    rows = grid.selectExpr("CAST(member_id AS STRING) AS raw_member_id", *marks)
    return rows.withColumn("member_id", na_to_null("raw_member_id")).where(F.col("member_id").isNotNull())


def session_rows(rows: DataFrame, dates: list[dt.date]) -> DataFrame:
    """A row with its ``practice_date`` for each session marked in ``rows``, in place of the marks."""
    marks = [c for c in rows.columns if c.startswith("_marks")]
    days = ", ".join(f"DATE'{d.isoformat()}'" for d in dates)
    others = [c for c in rows.columns if c not in marks]
    long = rows.selectExpr(*rows.columns, f"posexplode(CAST(array({days}) AS ARRAY<DATE>)) AS (_pos, practice_date)")
    return long.where(f"getbit(element_at(array({', '.join(marks)}), shiftright(_pos, 6) + 1), _pos % 64) = 1").select(*others, "practice_date")


def unpivot_attendance(grid: DataFrame, members: DataFrame, materialize=_same) -> Loaded:
    """Wide attendance grid to ``attendance(member_id, practice_date)``.

    Any mark that is not an NA token counts as present.  Rows without a
    member_id are dropped; pairs of unknown members are rejected; repeated
    pairs count once.  A member's grid rows are merged before they become one
    row per session, so no task gathers pairs.
    """
    dates = [date for _, date in session_columns(grid)]
    flagged = materialize(_known_members(marked_sessions(grid), F.col("member_id"), members))
    marks = [c for c in flagged.columns if c.startswith("_marks")]
    merged = flagged.where(F.col("_known")).groupBy("member_id").agg(*[F.bit_or(c).alias(c) for c in marks])
    orphans = session_rows(flagged.where(~F.col("_known")), dates).select(
        F.lit("attendance_grid").alias("sheet"), F.lit("orphan").alias("reason"),
        F.col("raw_member_id").alias("member_id"),
        F.create_map(
            F.lit("member_id"), F.col("raw_member_id"),
            F.lit("practice_date"), F.date_format("practice_date", "yyyy-MM-dd"),
        ).alias("cells"),
    )
    return Loaded(session_rows(merged, dates), orphans)


def load_dues(sheet: DataFrame, members: DataFrame, materialize=_same) -> Loaded:
    """Dues sheet to ``dues(member_id, paid_date)``, one row per pair.

    Rows with a null cell are dropped silently; a bad date, an overlong id
    or an unknown member rejects the row; repeated pairs count once.
    """
    df = _with_raw(sheet, ("member_id", "paid_date"))
    df = df.select(
        na_to_null("member_id").alias("member_id"), na_to_null("paid_date").alias("_date_text"),
        "_cells", "_raw_member_id",
    ).where(F.col("member_id").isNotNull() & F.col("_date_text").isNotNull())
    df = df.withColumn("paid_date", parse_date("_date_text"))
    df = _known_members(df, F.col("member_id"), members)
    df = df.withColumn("_reason", _first_reason(
        (F.col("paid_date").isNull(), "bad_value"),
        (_too_long("dues_sheet", ["member_id"]), "too_long"),
        (~F.col("_known"), "orphan"),
    ))
    df = materialize(df)
    dues = df.where(F.col("_reason").isNull()).select("member_id", "paid_date").distinct()
    return Loaded(dues, _quarantine(df.where(F.col("_reason").isNotNull()), "dues_sheet"))


def load_prices(sheet: DataFrame, materialize=_same) -> Loaded:
    """Price sheet to ``prices(item, amount, tier)``; text kept exactly."""
    df = _with_raw(sheet, ("item", "amount", "tier"))
    df = df.select(
        na_to_null("item").alias("item"), na_to_null("amount").alias("_amount_text"),
        na_to_null("tier").alias("tier"), "_cells",
        F.lit(None).cast("string").alias("_raw_member_id"),
    ).withColumn("amount", parse_integer("_amount_text"))
    df = df.withColumn("_reason", _first_reason(
        (F.col("_amount_text").isNotNull() & F.col("amount").isNull(), "bad_value"),
        (F.col("item").isNull() | F.col("_amount_text").isNull() | F.col("tier").isNull(),
         "missing_required"),
        (_too_long("price_sheet", ["item", "tier"]), "too_long"),
    ))
    df = materialize(df)
    prices = df.where(F.col("_reason").isNull()).select("item", "amount", "tier").distinct()
    return Loaded(prices, _quarantine(df.where(F.col("_reason").isNotNull()), "price_sheet"))


def load_charges(sheet: DataFrame, members: DataFrame | None, materialize=_same) -> Loaded:
    """Charge sheet to ``charges``; every kept row is a separate charge.

    Without ``members`` unknown ids are kept, for jobs that look up the sums
    of each id instead of every row.
    """
    cols = ("local_name", "member_id", "item", "qty", "update_date")
    df = _with_raw(sheet, cols)
    df = df.select(
        na_to_null("local_name").alias("local_name"), na_to_null("member_id").alias("member_id"),
        na_to_null("item").alias("item"), na_to_null("qty").alias("_qty_text"),
        na_to_null("update_date").alias("_date_text"), "_cells", "_raw_member_id",
    ).withColumn("qty", parse_decimal("_qty_text", QTY_TYPE, DECIMAL_PATTERN)) \
     .withColumn("update_date", parse_date("_date_text"))
    df = (df.withColumn("_known", F.lit(True)) if members is None
          else _known_members(df, F.col("member_id"), members))
    df = df.withColumn("_reason", _first_reason(
        ((F.col("_qty_text").isNotNull() & F.col("qty").isNull())
         | (F.col("_date_text").isNotNull() & F.col("update_date").isNull()), "bad_value"),
        (_too_long("charge_sheet", ["local_name", "member_id", "item"]), "too_long"),
        (F.col("member_id").isNotNull() & ~F.col("_known"), "orphan"),
    ))
    df = materialize(df)
    charges = df.where(F.col("_reason").isNull()).select(*cols)
    return Loaded(charges, _quarantine(df.where(F.col("_reason").isNotNull()), "charge_sheet"))


def load_payments(sheet: DataFrame, members: DataFrame | None, materialize=_same) -> Loaded:
    """Payment sheet to ``payments``; repeats and id-less payments are kept.

    Without ``members`` unknown ids are kept, as in ``load_charges``.
    """
    cols = ("member_id", "description", "paid_amount", "payment_date")
    df = _with_raw(sheet, cols)
    df = df.select(
        na_to_null("member_id").alias("member_id"), na_to_null("description").alias("description"),
        na_to_null("paid_amount").alias("_amount_text"),
        na_to_null("payment_date").alias("_date_text"), "_cells", "_raw_member_id",
    ).withColumn("paid_amount", parse_decimal("_amount_text", MONEY_TYPE, MONEY_PATTERN)) \
     .withColumn("payment_date", parse_date("_date_text"))
    df = (df.withColumn("_known", F.lit(True)) if members is None
          else _known_members(df, F.col("member_id"), members))
    df = df.withColumn("_reason", _first_reason(
        ((F.col("_amount_text").isNotNull() & F.col("paid_amount").isNull())
         | (F.col("_date_text").isNotNull() & F.col("payment_date").isNull()), "bad_value"),
        (_too_long("payment_sheet", ["member_id", "description"]), "too_long"),
        (F.col("member_id").isNotNull() & ~F.col("_known"), "orphan"),
    ))
    df = materialize(df)
    payments = df.where(F.col("_reason").isNull()).select(*cols)
    return Loaded(payments, _quarantine(df.where(F.col("_reason").isNotNull()), "payment_sheet"))


def load_announcements(board: DataFrame) -> DataFrame:
    """Announcement sheet with typed dates; ``seq`` keeps the sheet order."""
    return board.select(
        F.col("seq").cast("bigint").alias("seq"),
        parse_date(na_to_null(F.col("date").cast("string"))).alias("date"),
        F.col("text").cast("string").alias("text"),
    )


REPAYMENT_TYPE = T.ArrayType(T.StructType([
    T.StructField("from_user", T.LongType()),
    T.StructField("to_user", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
]))


def latest_versions(raw: DataFrame, keys=("expense_id",)) -> DataFrame:
    """One landed row per expense_id: the version with the greatest updated_at.

    A single aggregation with map-side combining, so an expense with many
    versions never gathers them in one place.  Finding the newest times first
    and joining them back sends every row through the shuffle, and takes longer.
    ``keys`` may name columns that follow from the id, by which rows are already grouped.
    """
    payload = F.struct(*[F.col(c) for c in raw.columns if c not in keys])
    return (raw.groupBy(*keys)
               .agg(F.max_by(payload, F.col("updated_at")).alias("_v"))
               .select(*keys, "_v.*"))


def type_expenses(rows: DataFrame) -> DataFrame:
    """Typed view of landed expense rows (amounts, time, category).

    Only the columns present in ``rows`` are typed, so a job that needs a
    few fields can narrow the scan before the newest version is chosen.
    """
    present = set(rows.columns)
    repayments = F.transform(
        F.coalesce(F.col("repayments"), F.array()),
        lambda r: F.struct(
            r["from_user"].cast("bigint").alias("from_user"),
            r["to_user"].cast("bigint").alias("to_user"),
            parse_decimal(r["amount"].cast("string"), MONEY_TYPE, DECIMAL_PATTERN).alias("amount"),
        ),
    ).cast(REPAYMENT_TYPE)
    typed = [
        ("expense_id", F.col("expense_id").cast("bigint")),
        ("description", F.col("description")),
        ("cost", parse_decimal("cost", MONEY_TYPE, DECIMAL_PATTERN)),
        ("cost_text", F.col("cost").cast("string")),
        ("expense_time", parse_service_time("date")),
        ("category_name", F.col("category.name")),
        ("repayments", repayments),
        ("updated_at", F.col("updated_at")),
    ]
    source = {"cost_text": "cost", "expense_time": "date", "category_name": "category"}
    return rows.select(*[expr.alias(name) for name, expr in typed
                         if source.get(name, name) in present])


def load_shared_expenses(raw: DataFrame, fields=None) -> DataFrame:
    """Landed expenses to one typed current row per expense_id.

    ``fields`` names the landed columns a job needs (besides the key and
    ``updated_at``); the scan then reads only those.
    """
    if fields is not None:
        raw = raw.select("expense_id", "updated_at", *fields)
    return type_expenses(latest_versions(raw))
