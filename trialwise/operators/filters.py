"""Row filters that are more than one built-in call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_any_field(df: DataFrame, cols: Sequence[str], value: str) -> DataFrame:
    """Rows where any listed field equals ``value`` as a whole value (a
    membership test over the fields, not a substring search); NULL never
    matches."""
    return df.where(F.coalesce(F.lit(value).isin(*[F.col(c) for c in cols]), F.lit(False)))
