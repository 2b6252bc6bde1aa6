"""Text rendering: reminder lines, ledger details, payloads, categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clubtally.config import CATEGORY_MAP, DEFAULT_CATEGORY


def round_balance(c) -> Column:
    """Round to a whole number, halves to even (522.5 gives 522)."""
    return F.bround(c, 0).cast("bigint")


def reminder_line(name, amount, template: str = "*{name}* 須繳納 ${amount}") -> Column:
    """Render one debtor's line from a template with ``{name}``/``{amount}``."""
    name = F.col(name) if isinstance(name, str) else name
    amount = F.col(amount) if isinstance(amount, str) else amount
    head, rest = template.split("{name}", 1)
    mid, tail = rest.split("{amount}", 1)
    return F.concat(F.lit(head), name, F.lit(mid), amount.cast("string"), F.lit(tail))


def split_description(prefix: str, cost_text, payer_name, debtor_names) -> Column:
    """``<prefix> - Original Cost: <cost>, Paid by <payer>, split by <d1/d2/...>/<payer>``."""
    return F.concat(
        F.lit(prefix + " - Original Cost: "), cost_text,
        F.lit(", Paid by "), payer_name,
        F.lit(", split by "), F.array_join(debtor_names, "/"),
        F.lit("/"), payer_name,
    )


def message_payload(text) -> Column:
    """JSON object with the single key ``text``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.to_json(F.struct(text.alias("text")))


def map_category(name, mapping: dict | None = None, default: tuple = DEFAULT_CATEGORY):
    """(category, subcategory) columns for an exact, case-sensitive name."""
    mapping = CATEGORY_MAP if mapping is None else mapping
    name = F.col(name) if isinstance(name, str) else name
    cat_map = F.create_map(*[x for k, (c, _) in mapping.items() for x in (F.lit(k), F.lit(c))])
    sub_map = F.create_map(*[x for k, (_, s) in mapping.items() for x in (F.lit(k), F.lit(s))])
    known = F.when(name.isNotNull(), name)
    category = F.coalesce(F.try_element_at(cat_map, known), F.lit(default[0]))
    subcategory = F.coalesce(F.try_element_at(sub_map, known), F.lit(default[1]))
    return category, subcategory


def raw_cells(columns) -> Column:
    """Map of column name to raw text for the row's non-null cells."""
    from clubtally.functions.parsing import quoted, sql_string
    entries = ", ".join(
        f"named_struct('key', {sql_string(c)}, 'value', CAST({quoted(c)} AS STRING))"
        for c in columns)
    return F.expr(f"map_from_entries(filter(array({entries}), e -> e.value IS NOT NULL))")
