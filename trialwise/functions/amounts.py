"""Money amounts stored as text ('$1,234,567')."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_amount(col) -> Column:
    """Whole-number amount after removing '$' and ','; NULL unless the rest
    is all ASCII digits (and fits a bigint)."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"[$,]", "")
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))
