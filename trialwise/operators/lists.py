"""Comma-separated lists stored in one text column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.functions.text import name_key, split_literal, trim_space


def explode_list(
    df: DataFrame,
    col: str,
    alias: str = "item",
    sep: str = ",",
    keep: Sequence[str] = (),
    trim: bool = False,
    drop_empty: bool = False,
) -> DataFrame:
    """One row per list item; a NULL list gives no rows.

    Items are kept as stored (no trimming or case folding) unless ``trim`` is
    set; empty items are kept unless ``drop_empty`` is set.  The explode runs
    inside the scan's stage, so it adds no shuffle.
    """
    item = F.explode(split_literal(col, sep)).alias(alias)
    out = df.select(*keep, item)
    if trim:
        out = out.withColumn(alias, trim_space(alias))
    if drop_empty:
        out = out.where(F.col(alias) != "")
    return out


def item_counts(
    df: DataFrame,
    col: str,
    alias: str = "item",
    by: Sequence[str] = (),
    sep: str = ",",
    trim: bool = False,
    drop_empty: bool = False,
) -> DataFrame:
    """Mentions per item (and per ``by`` keys) as column ``n``.

    Spark aggregates map-side before the shuffle, so a dominant item costs
    one partial count per input partition, not one shuffled row per mention.
    """
    items = explode_list(df, col, alias, sep, keep=by, trim=trim, drop_empty=drop_empty)
    return items.groupBy(*by, alias).agg(F.count(F.lit(1)).alias("n"))


def distinct_items(col: str, sep: str = ",") -> F.Column:
    """The non-empty items of a list, each once, in code-point order."""
    items = F.filter(split_literal(col, sep), lambda x: x != "")
    return F.array_sort(F.array_distinct(items))


def distinct_keys(col: str, sep: str = ",") -> F.Column:
    """The comparison keys of a list's items, each once, empty ones dropped; none for a
    NULL list."""
    keys = F.filter(F.array_distinct(F.transform(split_literal(col, sep), name_key)), lambda k: k != "")
    return F.coalesce(keys, F.array().cast("array<string>"))
