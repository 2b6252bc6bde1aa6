"""Column expressions: every function takes and returns ``Column`` objects."""

from clubtally.functions.dates import (
    parse_service_time, same_year, split_timestamp, trailing_month_bounds,
)
from clubtally.functions.parsing import (
    char_length, is_date_text, is_decimal_text, is_integer_text, is_money_text,
    na_to_null, normalize_birthday, normalize_mark, parse_date, parse_decimal,
    parse_integer,
)
from clubtally.functions.text import (
    map_category, message_payload, raw_cells, reminder_line, round_balance,
    split_description,
)

__all__ = [
    "char_length", "is_date_text", "is_decimal_text", "is_integer_text",
    "is_money_text", "map_category", "message_payload", "na_to_null",
    "normalize_birthday", "normalize_mark", "parse_date", "parse_decimal",
    "parse_integer", "parse_service_time", "raw_cells", "reminder_line",
    "round_balance", "same_year", "split_description", "split_timestamp",
    "trailing_month_bounds",
]
