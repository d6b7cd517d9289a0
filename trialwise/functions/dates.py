"""Month texts of the registry ('Mar 2021') as strict, exception-free expressions.

Registry months are English three-letter abbreviations followed by one space
and a four-digit year.  Parsing is written with built-in string functions
instead of a datetime pattern, so 'March 2021', 'TBD 2021' or a trailing
space yield NULL rather than an error under ANSI mode, and the result does
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order.
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

# A whole value: month abbreviation in any case, one space, four digits.
_MONTH_TEXT = r"^(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names(lower: bool = False) -> Column:
    return F.array(*[F.lit(m.lower() if lower else m) for m in MONTH_ABBREVIATIONS])


def is_month_text(col) -> Column:
    """True when the whole value reads like 'Mar 2021' (any letter case).

    NULL input gives False, so the test can be used directly in filters and
    conditional counts.
    """
    return F.coalesce(_col(col).rlike(_MONTH_TEXT), F.lit(False))


def month_index(col) -> Column:
    """1-12 for a three-letter abbreviation in any case, else NULL."""
    pos = F.array_position(_names(lower=True), F.lower(_col(col)))
    return F.nullif(pos, F.lit(0)).cast("int")


def month_number(col) -> Column:
    """1-12 for a title-case abbreviation ('Jan'...'Dec'), else NULL."""
    return F.nullif(F.array_position(_names(), _col(col)), F.lit(0)).cast("int")


def calendar_rank(col) -> Column:
    """Sort key that puts 'Jan'...'Dec' in calendar order and other text
    after them (use together with the text itself as a second key)."""
    return F.coalesce(month_number(col), F.lit(13))


def month_name(month_no) -> Column:
    """Title-case abbreviation of a month number 1-12."""
    return F.element_at(_names(), _col(month_no).cast("int"))


def month_ordinal(col) -> Column:
    """year * 12 + month - 1 for a strict month text, else NULL.

    Differences of ordinals are whole months between two month texts.
    """
    c = _col(col)
    year = F.substring(c, 5, 4).cast("int")
    return F.when(is_month_text(c), year * 12 + month_index(F.substring(c, 1, 3)) - 1)


# A whole value: full month name in any case, one space, a day, a comma and a year.
_DAY_OF_MONTH_TEXT = (
    r"^(?i:january|february|march|april|may|june|july|august|september|october|november|december)"
    r" [0-9]{1,2}, [0-9]{4}\z"
)


def start_month_ordinal(col) -> Column:
    """year * 12 + month - 1 of a start date, else NULL.

    Start dates read like 'Mar 2019' or like 'March 3, 2019'; the latter must be
    a real date.
    """
    c = _col(col)
    month = month_index(F.substring(c, 1, 3))
    year = F.right(c, F.lit(4)).try_cast("int")
    day = F.regexp_extract(c, r" ([0-9]{1,2}),", 1).try_cast("int")
    is_day = c.rlike(_DAY_OF_MONTH_TEXT) & day.between(1, F.day(F.last_day(F.make_date(year, month, F.lit(1)))))
    return F.when(is_day, year * 12 + month - 1).otherwise(month_ordinal(c))


def date_ordinal(col) -> Column:
    """year * 12 + month - 1 of a date."""
    return F.year(col) * 12 + F.month(col) - 1


def ordinal_date(ordinal) -> Column:
    """The first day of the month with this ordinal."""
    o = _col(ordinal)
    return F.make_date(F.floor(o / 12).cast("int"), (o % 12 + 1).cast("int"), F.lit(1))


def first_of_month(col) -> Column:
    """The first day of a strict month text as a DATE, else NULL."""
    c = _col(col)
    return F.when(
        is_month_text(c),
        F.make_date(
            F.substring(c, 5, 4).cast("int"),
            month_index(F.substring(c, 1, 3)),
            F.lit(1),
        ),
    )


def to_epoch(col, fmt: str) -> Column:
    """Seconds since the epoch of text in ``fmt``; NULL when it does not parse."""
    return F.unix_seconds(F.try_to_timestamp(_col(col), F.lit(fmt)))


def from_epoch(col, fmt: str) -> Column:
    """Format epoch seconds as text in ``fmt`` (session time zone)."""
    return F.from_unixtime(_col(col), fmt)


# A day-month-year text as the SQL form of the monthly report builds it.
_DAY_TEXT = r"^01-(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}\z"


def month_text_epoch(col) -> tuple[Column, Column]:
    """Build '01-' + first three characters + '-' + up to 8 characters from
    position 5 and read it as a day.  Returns (epoch seconds at midnight UTC,
    'dd-MM-yyyy' text); both NULL when the built text is not a valid day.

    Epoch seconds come from the day number, so no time zone is involved.
    """
    c = _col(col)
    built = F.concat(F.lit("01-"), F.substring(c, 1, 3), F.lit("-"), F.substring(c, 5, 8))
    ok = F.coalesce(built.rlike(_DAY_TEXT), F.lit(False))
    day = F.when(
        ok,
        F.make_date(
            F.substring(built, 8, 4).cast("int"),
            month_index(F.substring(built, 4, 3)),
            F.lit(1),
        ),
    )
    epoch = F.unix_date(day).cast("long") * F.lit(86400)
    return epoch, F.date_format(day, "dd-MM-yyyy")
