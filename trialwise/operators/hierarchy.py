"""Dotted hierarchy codes ('C04.017.002'): roots, parents and ancestors.

The parent of a code is the code without its last '.'-separated segment; a
code without '.' is a root.  Ancestors are computed per code with array
expressions, so walking the tree needs no iterative self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialwise.functions.text import split_literal


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ancestors(code) -> Column:
    """array<struct<ancestor, distance>> of every proper ancestor, parent
    first (distance 1); NULL for roots."""
    parts = split_literal(_col(code), ".")
    n = F.size(parts)
    chain = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.struct(
            F.array_join(F.slice(parts, 1, i), ".").alias("ancestor"),
            (n - i).cast("int").alias("distance"),
        ),
    )
    return F.when(n > 1, chain)


def self_and_ancestors(code) -> Column:
    """The code followed by all its ancestors, as array<string>."""
    c = _col(code)
    return F.concat(F.array(c), F.coalesce(F.transform(ancestors(c), lambda x: x["ancestor"]), F.array().cast("array<string>")))


def ancestor_closure(mesh: DataFrame) -> DataFrame:
    """(tree, ancestor, distance, in_mesh) for every distinct code and each
    proper ancestor; ancestors missing from the table are listed too.

    Each code is listed with itself (distance 0) and its ancestors; a window
    over each listed code then tells whether the code itself occurs in the
    table, so the table is read once.
    """
    codes = mesh.select("tree").where(F.col("tree").isNotNull()).distinct()
    with_self = F.concat(
        F.array(F.struct(F.col("tree").alias("ancestor"), F.lit(0).alias("distance"))),
        F.coalesce(ancestors("tree"), F.array().cast("array<struct<ancestor:string,distance:int>>")),
    )
    chain = codes.select("tree", F.inline(with_self))
    present = F.max(F.col("distance") == 0).over(Window.partitionBy("ancestor"))
    return chain.withColumn("in_mesh", present).where(F.col("distance") > 0)


def rollup_all_levels(direct: DataFrame, code_col: str = "code", measure: str = "n_direct") -> DataFrame:
    """Add ``n_total``: a code's own measure plus that of every descendant.

    Each code's measure is sent to itself and to each ancestor (depth-many
    rows per code) and summed; map-side combining keeps hot roots cheap.
    """
    spread = direct.select(F.explode(self_and_ancestors(code_col)).alias(code_col), measure)
    totals = spread.groupBy(code_col).agg(F.sum(measure).alias("n_total"))
    out = totals.join(direct, code_col, "left")
    return out.select(code_col, F.coalesce(F.col(measure), F.lit(0)).cast("long").alias(measure), "n_total")
