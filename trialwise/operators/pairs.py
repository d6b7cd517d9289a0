"""Pairs of items that occur together in one record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unordered_pairs(items) -> Column:
    """array<struct<a, b>> of every pair i < j of a sorted, distinct array.

    A record of m items gives m(m-1)/2 pairs; the count is bounded by the
    record's own list, not by any group of records.
    """
    arr = F.col(items) if isinstance(items, str) else items
    n = F.size(arr)
    return F.when(
        n >= 2,
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), n - 1),
                lambda i: F.transform(
                    F.sequence(i + 1, n),
                    lambda j: F.struct(F.element_at(arr, i).alias("a"), F.element_at(arr, j).alias("b")),
                ),
            )
        ),
    )
