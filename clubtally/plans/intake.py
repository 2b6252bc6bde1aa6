"""Intake of the files that downloads leave: the club's CSV exports and the expense service's JSON lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubtally.config import QTY_TYPE, output_root
from clubtally.functions.text import raw_cells
from clubtally.operators import loading
from clubtally.plans.books import BOOKS_TABLES, Books, Sheets
from clubtally.sources.sheets import scan_sheet, split_expense_lines


def plain_number(name: str) -> Column:
    """A decimal's digits without exponent, trailing fraction zeros or a bare point."""
    size = F.abs(F.col(name).cast(QTY_TYPE))
    whole = F.floor(size)
    fraction = F.lpad(((size - whole) * 10**12).cast("bigint").cast("string"), 12, "0")
    text = F.concat(whole.cast("string"), F.lit("."), fraction)
    return F.concat(F.when(F.col(name) < 0, "-").otherwise(""), F.regexp_replace(text, r"\.?0*$", ""))


def books_cells(books: Books) -> DataFrame:
    """Every row of the six books tables as ``table_name`` and a map of its cells' texts."""
    def rows(name: str) -> DataFrame:
        table = books.table(name)
        text = [plain_number(c).alias(c) if kind.startswith("decimal") else F.col(c).cast("string").alias(c) for c, kind in table.dtypes]
        return table.select(*text).select(F.lit(name).alias("table_name"), raw_cells(table.columns).alias("cells"))
    return reduce(DataFrame.unionAll, [rows(name) for name, _ in BOOKS_TABLES])


def load_csv_exports(spark: SparkSession, folder: str) -> Books:
    """The books from a folder with CSV files for each sheet, such as ``roster.csv``, whatever their order of columns."""
    return Books(Sheets(**{sheet: scan_sheet(spark, f"{folder.rstrip('/')}/{sheet}.csv") for _, sheet in BOOKS_TABLES}))


def load_expense_lines(spark: SparkSession, path: str, unreadable: str | None = None) -> DataFrame:
    """Current shared expenses from JSON lines; lines that can't be read are written to ``unreadable`` with their text."""
    landed, bad = split_expense_lines(spark, path)
    bad.write.mode("overwrite").parquet(unreadable or f"{output_root(spark)}/unreadable_expense_lines")
    return loading.load_shared_expenses(landed)
