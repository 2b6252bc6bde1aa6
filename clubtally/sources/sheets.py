"""Readers for exported sheet tabs and landed shared-expense records.

A folder of tables holds one dataset per name: as Parquet
(``<root>/<name>.parquet``), as CSV exports (``<root>/<name>.csv``) or, for
shared expenses as the service sends them, as JSON lines (``<root>/<name>.json``).
Sheets are read as all-text columns and bound by header name, never by
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw tables of the club's books and of the shared-expense service.
SHEET_NAMES = (
    "roster", "attendance_grid", "dues_sheet", "price_sheet", "charge_sheet",
    "payment_sheet", "notice_board", "split_users", "shared_expenses",
)

SHARED_EXPENSE_SCHEMA = T.StructType([
    T.StructField("expense_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("cost", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("category", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("repayments", T.ArrayType(T.StructType([
        T.StructField("from_user", T.LongType()),
        T.StructField("to_user", T.LongType()),
        T.StructField("amount", T.StringType()),
    ]))),
    T.StructField("updated_at", T.TimestampType()),
])

# CSV options that round-trip text exactly: RFC-4180 quoting, no trimming,
# empty cells as nulls on read.
CSV_READ_OPTIONS = {
    "header": "true", "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, CSV exports or JSON lines."""
    root = root.rstrip("/")
    for path, reader in ((f"{root}/{name}.parquet", spark.read.parquet),
                         (f"{root}/{name}.csv", lambda p: scan_sheet(spark, p)),
                         (f"{root}/{name}.json", lambda p: scan_shared_expenses(spark, p)),
                         (f"{root}/{name}", spark.read.parquet)):
        if _exists(spark, path):
            return reader(path)
    raise FileNotFoundError(f"no table {name!r} under {root}")


def read_sheet(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A sheet tab as text columns (numbers that a sheet stores stay typed)."""
    return read_table(spark, root, name)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted cell of these CSV files goes on in the next line."""
    return not spark.read.text(path).where(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).isEmpty()


def scan_sheet(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Every cell of an exported tab (CSV with a header row) as text.

    Columns go by the header's names.  Cells beyond the header are ignored, and
    missing ones are null.  Files that differ in their header can't be read
    together.  Unless ``multi_line`` says so, the files are searched for cells with
    line breaks; without any, large files are split across tasks.
    """
    multi_line = has_line_breaks(spark, path) if multi_line is None else multi_line
    options = dict(CSV_READ_OPTIONS, multiLine=str(multi_line).lower(), inferSchema="false", enforceSchema="false")
    return spark.read.options(**options).csv(path)


def scan_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   na_tokens=None) -> DataFrame:
    """Read a tab and type its columns by header name.

    Cells equal to an NA token become null; text that does not parse as the
    column's type becomes null too (use the checks to report such cells).
    """
    from clubtally.config import NA_TOKENS
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    raw = scan_sheet(spark, path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in raw.columns else F.lit(None).cast("string")
        c = F.when(~c.isin(*tokens), c)
        if not isinstance(field.dataType, T.StringType):
            c = F.trim(c).try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def split_expense_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Expenses from JSON lines, and the lines that hold none, with their full text as ``line``.

    An expense is a JSON object with an ``expense_id`` and a time ``updated_at``
    in ISO 8601.  The order of keys and unknown keys don't matter.
    """
    fields = [T.StructField(f.name, T.StringType() if f.name == "updated_at" else f.dataType) for f in SHARED_EXPENSE_SCHEMA]
    schema = T.StructType([*fields, T.StructField("_unreadable", T.StringType())])
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = lines.select(F.col("value").alias("line"), F.from_json("value", schema, {"columnNameOfCorruptRecord": "_unreadable"}).alias("row"))
    parsed = parsed.withColumn("updated_at", F.col("row.updated_at").try_cast("timestamp"))
    good = F.coalesce(F.ltrim("line").startswith("{") & F.col("row._unreadable").isNull() & F.col("row.expense_id").isNotNull()
                      & F.col("updated_at").isNotNull(), F.lit(False))
    names = [f"row.{f.name}" for f in fields if f.name != "updated_at"]
    return parsed.where(good).select(*names, "updated_at"), parsed.where(~good).select("line")


def scan_shared_expenses(spark: SparkSession, path: str) -> DataFrame:
    """Landed shared-expense records (JSON lines or Parquet) with nesting."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.schema(SHARED_EXPENSE_SCHEMA).json(path)
