"""Parsing the date texts of the debt feed.

A date text is valid when, after trimming surrounding white space, it is
``YYYY-MM-DD`` naming a real calendar day with a year from 1678 to 2261,
alone or followed by a space or ``T`` and a time ``HH:MM:SS``.  Its value is
that day.  Anything else (day-first layouts, impossible days such as
2019-02-30, junk, out-of-range years) is unknown and parses to null.  The year
range keeps a mistyped year from stretching the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_YEAR = 1678
MAX_YEAR = 2261

#: Accepted layout: a day, optionally followed by a time of day.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"

UNKNOWN_DATE_KEY = -1


#: Characters trimmed around a date text: space, tab, line feed, vertical tab,
#: form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def parse_date_text(text: Column) -> Column:
    """The day a date text names, or null when the text is not a valid date.

    The layout and the year range are checked on the text (four digits compare
    like numbers), so the date conversion runs once, only for candidates; it
    rejects impossible days such as 2019-02-30.
    """
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    candidate = trimmed.rlike(DATE_TEXT_PATTERN) & F.substring(trimmed, 1, 4).between(
        f"{MIN_YEAR:04d}", f"{MAX_YEAR:04d}")
    return F.when(candidate, F.try_to_date(F.substring(trimmed, 1, 10), "yyyy-MM-dd")).otherwise(
        F.lit(None).cast("date"))


#: Layouts in which a source may write days, and where year, month and day then stand.
DATE_LAYOUTS = {"YYYY-MM-DD": (r"^(\d{4})-(\d{2})-(\d{2})", "$1-$2-$3"),
                "DD/MM/YYYY": (r"^(\d{2})/(\d{2})/(\d{4})", "$3-$2-$1"),
                "MM/DD/YYYY": (r"^(\d{2})/(\d{2})/(\d{4})", "$3-$1-$2")}


def as_iso_text(text: Column, layout: str) -> Column:
    """A date text of the given layout in the form that ``parse_date_text`` reads; others are null."""
    pattern, order = DATE_LAYOUTS[layout]
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(pattern), F.regexp_replace(trimmed, pattern, order))


def found_layouts(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """For each column of date texts, the layout that makes most of its texts valid dates.

    The columns are looked through together in one pass.  Of equally good
    layouts the first in ``DATE_LAYOUTS`` is taken.
    """
    valid = [F.count(parse_date_text(as_iso_text(F.col(column), layout)))
             for column in columns for layout in DATE_LAYOUTS]
    counts = iter(rows.agg(*[count.alias(f"n{i}") for i, count in enumerate(valid)]).first())
    by_layout = {column: {layout: next(counts) for layout in DATE_LAYOUTS} for column in columns}
    return {column: max(found, key=found.get) for column, found in by_layout.items()}


def date_key(day: Column) -> Column:
    """The integer key ``yyyymmdd`` of a day, or -1 for an unknown day."""
    key = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.coalesce(key.cast("int"), F.lit(UNKNOWN_DATE_KEY))
