"""Integrity checks on the raw sheets.

The books tables declare keys, references, required columns, widths and
types.  Each check here is a query that returns the offending keys, ids or
cells, computed in one pass per sheet and aggregated before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.config import NA_TOKENS, SHEET_WIDTHS
from clubtally.functions.parsing import (
    DECIMAL_PATTERN, INTEGER_PATTERN, MONEY_PATTERN, char_length, na_to_null, parse_date,
)
from clubtally.operators.loading import grid_cells, session_columns

# Typed columns of each sheet and the kind of text each must hold.
SHEET_TYPES = {
    "roster": {"birthday": "date"},
    "dues_sheet": {"paid_date": "date"},
    "price_sheet": {"amount": "integer"},
    "charge_sheet": {"qty": "decimal", "update_date": "date"},
    "payment_sheet": {"paid_amount": "money", "payment_date": "date"},
}

_PATTERNS = {"integer": INTEGER_PATTERN, "decimal": DECIMAL_PATTERN, "money": MONEY_PATTERN}


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _text(c):
    return F.col(c).cast("string")


def key_repeats(df: DataFrame, key) -> DataFrame:
    """Values of a simple or composite key held by two or more rows."""
    key = [key] if isinstance(key, str) else list(key)
    return (df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in key))
              .groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") >= 2))


def orphan_rows(child: DataFrame, parent: DataFrame, key: str = "member_id") -> DataFrame:
    """Rows of ``child`` whose non-null key is missing from ``parent``."""
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(keys, key, "left_anti")


def duplicate_keys(roster: DataFrame, grid: DataFrame, dues: DataFrame,
                   prices: DataFrame) -> DataFrame:
    """Keys held by two or more rows of the roster, grid, dues and price sheets.

    NA tokens are null first and rows with a null key part are ignored.  Dues
    dates that parse are compared as dates (rendered ISO), others as text.
    """
    roster_keys = (roster.select(na_to_null(_text("member_id")).alias("m"))
                         .where(F.col("m").isNotNull())
                         .select(F.lit("roster").alias("table_name"), F.array("m").alias("key")))
    cells = grid_cells(grid).where(F.col("member_id").isNotNull())
    grid_keys = cells.select(
        F.lit("attendance_grid").alias("table_name"),
        F.array(F.col("member_id"), F.date_format("practice_date", "yyyy-MM-dd")).alias("key"))
    d = dues.select(na_to_null(_text("member_id")).alias("m"),
                    na_to_null(_text("paid_date")).alias("t"))
    dues_keys = d.where(F.col("m").isNotNull() & F.col("t").isNotNull()).select(
        F.lit("dues_sheet").alias("table_name"),
        F.array(F.col("m"), F.coalesce(F.date_format(parse_date("t"), "yyyy-MM-dd"), F.col("t")))
        .alias("key"))
    p = prices.select(*[na_to_null(_text(c)).alias(c) for c in ("item", "amount", "tier")])
    price_keys = p.where(F.col("item").isNotNull() & F.col("amount").isNotNull()
                         & F.col("tier").isNotNull()).select(
        F.lit("price_sheet").alias("table_name"), F.array("item", "amount", "tier").alias("key"))
    keys = _union([roster_keys, grid_keys, dues_keys, price_keys])
    return (keys.groupBy("table_name", "key").agg(F.count("*").alias("n"))
                .where(F.col("n") >= 2))


def orphan_member_refs(roster: DataFrame, grid: DataFrame, dues: DataFrame,
                       charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Member ids used by other sheets that no roster row holds.

    References are counted per sheet and id first, so the anti-join against
    the roster sees one row per distinct id, however skewed the usage.
    """
    marks = [F.col(c).cast("string") for c, _ in session_columns(grid)]
    present = F.exists(F.array(*marks), lambda x: ~x.isin(*NA_TOKENS)) if marks else F.lit(False)
    grid_refs = grid.select(na_to_null(_text("member_id")).alias("member_id"),
                            present.alias("_present")).where(F.col("_present"))
    grid_refs = grid_refs.select(F.lit("attendance_grid").alias("table_name"), "member_id")
    dues_refs = (dues.select(na_to_null(_text("member_id")).alias("member_id"),
                             na_to_null(_text("paid_date")).alias("_d"))
                     .where(F.col("_d").isNotNull())
                     .select(F.lit("dues_sheet").alias("table_name"), "member_id"))
    charge_refs = charges.select(F.lit("charge_sheet").alias("table_name"),
                                 na_to_null(_text("member_id")).alias("member_id"))
    payment_refs = payments.select(F.lit("payment_sheet").alias("table_name"),
                                   na_to_null(_text("member_id")).alias("member_id"))
    refs = _union([grid_refs, dues_refs, charge_refs, payment_refs]).where(
        F.col("member_id").isNotNull())
    counted = refs.groupBy("table_name", "member_id").agg(F.count("*").alias("n"))
    known = roster.select(_text("member_id").alias("member_id")).where(
        F.col("member_id").isNotNull()).distinct()
    return counted.join(known, "member_id", "left_anti").select("table_name", "member_id", "n")


def missing_required_values(prices: DataFrame, required=("item", "amount", "tier"),
                            table_name: str = "price_sheet") -> DataFrame:
    """Null counts of required columns that can still be null at load time."""
    counts = prices.agg(*[
        F.count(F.when(na_to_null(_text(c)).isNull(), 1)).alias(c) for c in required])
    rows = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).cast("bigint").alias("n"))
        for c in required])
    return counts.select(F.inline(rows)).where(F.col("n") > 0)


def overlong_values(sheets: dict[str, DataFrame], widths=None) -> DataFrame:
    """Cells longer than their declared width, in code points after rtrim."""
    widths = SHEET_WIDTHS if widths is None else widths
    frames = []
    for name, df in sheets.items():
        spec = widths.get(name, {})
        if not spec:
            continue
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), _text(c).alias("value"),
                     F.lit(w).alias("_width"))
            for c, w in spec.items()])
        frames.append(df.select(F.lit(name).alias("table_name"), F.inline(cells))
                        .where(F.col("value").isNotNull())
                        .withColumn("n_chars", char_length(F.col("value")))
                        .where(F.col("n_chars") > F.col("_width"))
                        .select("table_name", "column_name", "value", "n_chars"))
    return _union(frames)


def _valid(kind: str, c):
    if kind == "date":
        return parse_date(c).isNotNull()
    return c.rlike(_PATTERNS[kind])


def uncastable_values(sheets: dict[str, DataFrame], types=None) -> DataFrame:
    """Non-null cells whose text is not a valid date, integer or decimal."""
    types = SHEET_TYPES if types is None else types
    frames = []
    for name, df in sheets.items():
        spec = types.get(name, {})
        if not spec:
            continue
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), _text(c).alias("value"),
                     _valid(kind, na_to_null(_text(c))).alias("_ok"),
                     na_to_null(_text(c)).isNull().alias("_blank"))
            for c, kind in spec.items()])
        frames.append(df.select(F.lit(name).alias("table_name"), F.inline(cells))
                        .where(~F.col("_blank") & ~F.col("_ok"))
                        .select("table_name", "column_name", "value"))
    return _union(frames)
