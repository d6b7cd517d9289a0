"""String expressions: literal splits, header tests, trimming and name keys."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_literal(col, sep: str = ",") -> Column:
    """Split at every occurrence of ``sep`` taken literally.

    ``F.split`` takes a regular expression, so the separator is escaped; the
    limit of -1 keeps empty items, trailing ones included ('A,,B,' gives
    ['A', '', 'B', '']).  NULL text gives a NULL list.
    """
    return F.split(_col(col), re.escape(sep), -1)


def is_header(id_col="id") -> Column:
    """True for a stray header row: the id field reads 'Id' in any case."""
    return F.coalesce(F.lower(_col(id_col)) == F.lit("id"), F.lit(False))


def not_header(id_col="id") -> Column:
    """True for every row that is data, NULL ids included."""
    return ~is_header(id_col)


# Unicode white space at either end of a value.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_space(col) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def name_key(col) -> Column:
    """Comparison key of a name: trimmed and lower-cased, inner text kept."""
    return F.lower(trim_space(col))


def strip_cr(col) -> Column:
    """Remove one carriage return at the very end of a line (``\\z`` is the
    absolute end, so only the last character can match)."""
    return F.regexp_replace(_col(col), r"\r\z", "")


def str_substring(col, pos: int, length: int) -> Column:
    """1-based slice of ``length`` characters (the third argument is a length)."""
    return F.substring(_col(col), pos, length)


def str_left(col, n: int) -> Column:
    """The first ``n`` characters, fewer if the value is shorter."""
    return F.left(_col(col), F.lit(n))


def str_replace(col, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old``."""
    return F.replace(_col(col), F.lit(old), F.lit(new))


def str_concat(*parts) -> Column:
    """Concatenate; any NULL part makes the result NULL."""
    return F.concat(*[_col(p) for p in parts])


def str_token(col, sep: str, index: int) -> Column:
    """The token at 0-based ``index`` after splitting on literal ``sep``."""
    return F.split_part(_col(col), F.lit(sep), F.lit(index + 1))
