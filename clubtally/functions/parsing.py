"""Strict text-to-value parsing for spreadsheet cells.

Sheets arrive as text.  A cell is converted only when its whole text has the
expected shape; Spark's lenient casts (which read ``2023`` or
``2023-01-05 junk`` as dates) are never applied to unchecked text.

Given a column name, each function returns one Spark SQL expression, so a
loader's row logic is parsed once by Spark instead of being assembled
piece by piece; given a ``Column``, it composes the same logic with the
DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clubtally.config import MONEY_TYPE, NA_TOKENS, QTY_TYPE

# A date: 4-digit year, 1-2 digit month and day, dashes or slashes.
DATE_PATTERN = r"^\s*(\d{4}[-/]\d{1,2}[-/]\d{1,2})\s*$"
# A whole number with an optional sign.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# A plain decimal: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^\s*[+-]?\d+(\.\d*)?\s*$"
# A money amount: a plain decimal with at most two fraction digits.
MONEY_PATTERN = r"^\s*[+-]?\d+(\.\d{0,2})?\s*$"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """A column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


NA_SQL = ", ".join(sql_string(t) for t in NA_TOKENS)


def na_to_null_sql(q: str) -> str:
    return f"CASE WHEN {q} IN ({NA_SQL}) THEN NULL ELSE {q} END"


def parse_date_sql(q: str) -> str:
    # Other text gives '', which is no date.
    return f"try_cast(replace(regexp_extract({q}, {sql_string(DATE_PATTERN)}, 1), '/', '-') AS DATE)"


def parse_decimal_sql(q: str, type_: str = QTY_TYPE, pattern: str = DECIMAL_PATTERN) -> str:
    return f"CASE WHEN {q} RLIKE {sql_string(pattern)} THEN try_cast(trim({q}) AS {type_}) END"


def parse_integer_sql(q: str) -> str:
    return f"CASE WHEN {q} RLIKE {sql_string(INTEGER_PATTERN)} THEN try_cast(trim({q}) AS INT) END"


def char_length_sql(q: str) -> str:
    return f"char_length(rtrim({q}))"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c) -> Column:
    """Null when the cell is null or one of the NA tokens, else the cell."""
    if isinstance(c, str):
        return F.expr(na_to_null_sql(quoted(c)))
    return F.when(~c.isin(*NA_TOKENS), c)


def parse_date(c) -> Column:
    """Date of ``YYYY-M-D`` / ``YYYY/M/D`` text; null for anything else."""
    if isinstance(c, str):
        return F.expr(parse_date_sql(quoted(c)))
    return F.replace(F.regexp_extract(c, DATE_PATTERN, 1), F.lit("/"), F.lit("-")).try_cast("date")


def is_date_text(c) -> Column:
    """True when the text is a real calendar day in the accepted shapes."""
    return parse_date(c).isNotNull()


def is_integer_text(c) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def is_money_text(c) -> Column:
    return _col(c).rlike(MONEY_PATTERN)


def parse_integer(c) -> Column:
    """Integer of whole-number text; null when the text is not one."""
    if isinstance(c, str):
        return F.expr(parse_integer_sql(quoted(c)))
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))


def parse_decimal(c, type_: str = QTY_TYPE, pattern: str = DECIMAL_PATTERN) -> Column:
    """Decimal of plain-decimal text; null when the text is not one."""
    if isinstance(c, str):
        return F.expr(parse_decimal_sql(quoted(c), type_, pattern))
    return F.when(c.rlike(pattern), F.trim(c).try_cast(type_))


def parse_money(c) -> Column:
    return parse_decimal(c, MONEY_TYPE, MONEY_PATTERN)


def char_length(c) -> Column:
    """Length in Unicode code points after dropping trailing spaces."""
    if isinstance(c, str):
        return F.expr(char_length_sql(quoted(c)))
    return F.length(F.rtrim(c))


def normalize_birthday(c, unknown: str = "0001-01-01") -> Column:
    """Birthday text to a date: blank gives the sentinel, bad text null."""
    if isinstance(c, str):
        q = quoted(c)
        return F.expr(f"CASE WHEN {q} = '' THEN DATE'{unknown}' ELSE {parse_date_sql(q)} END")
    return F.when(c == "", F.lit(unknown).cast("date")).otherwise(parse_date(c))


def normalize_mark(c) -> Column:
    """Attendance mark: a lower-case ``v`` reads as ``Y``; other marks stay."""
    c = _col(c)
    return F.when(c == "v", F.lit("Y")).otherwise(c)
