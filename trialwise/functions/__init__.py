"""Column expressions that add registry semantics to built-in functions."""

from trialwise.functions.amounts import parse_amount
from trialwise.functions.dates import (
    MONTH_ABBREVIATIONS,
    calendar_rank,
    date_ordinal,
    first_of_month,
    from_epoch,
    is_month_text,
    month_index,
    month_name,
    month_number,
    month_ordinal,
    month_text_epoch,
    ordinal_date,
    start_month_ordinal,
    to_epoch,
)
from trialwise.functions.text import (
    is_header,
    name_key,
    not_header,
    split_literal,
    str_concat,
    str_left,
    str_replace,
    str_substring,
    str_token,
    strip_cr,
    trim_space,
)

__all__ = [
    "MONTH_ABBREVIATIONS",
    "calendar_rank",
    "date_ordinal",
    "first_of_month",
    "from_epoch",
    "is_header",
    "is_month_text",
    "month_index",
    "month_name",
    "month_number",
    "month_ordinal",
    "month_text_epoch",
    "name_key",
    "ordinal_date",
    "not_header",
    "parse_amount",
    "split_literal",
    "start_month_ordinal",
    "str_concat",
    "str_left",
    "str_replace",
    "str_substring",
    "str_token",
    "strip_cr",
    "to_epoch",
    "trim_space",
]
