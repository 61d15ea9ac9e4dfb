"""Splitting `::` lines into fields, parsing numbers and rendering records.

Field splitting follows the export format's rule: a line is cut at every
separator, left to right, and empty fields at the end of the line are dropped
before the fields are counted.  So ``1::2::5::`` has three fields,
``1::2::5::9::`` has four, and ``1::2::5:::`` has four with ``:`` last.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trailing_separators(sep: str) -> str | None:
    """Regex for the run of separators that yields only empty trailing fields.

    A one-character separator: every trailing copy is a cut.  A separator made
    of one repeated character, such as ``::``, pairs the characters of a
    trailing run from the left, so only a run of whole copies not preceded by
    the same character produces nothing but empty fields.
    """
    esc = re.escape(sep)
    if len(sep) == 1:
        return f"(?:{esc})+$"
    if set(sep) == {sep[0]}:
        return f"(?<!{re.escape(sep[0])})(?:{esc})+$"
    return None


def split_fields(col, sep: str = "::") -> Column:
    """Split text into an array of fields, dropping trailing empty fields.

    Text that is empty, or made only of separators, has no fields.
    """
    col = _col(col)
    esc = re.escape(sep)
    tail = _trailing_separators(sep)
    if tail is not None:
        # Only text with a separator near its end is searched for empty fields there; `$` may stand before a line break.
        near_end = F.substring(col, -len(sep) - 2, len(sep) + 2)
        stripped = F.when(F.contains(near_end, F.lit(sep)), F.regexp_replace(col, tail, "")).otherwise(col)
        return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
            F.split(stripped, esc, -1))
    parts = F.split(col, esc, -1)
    keep = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.slice(parts, 1, F.coalesce(keep, F.lit(0)))


def parse_long(col) -> Column:
    """Text to a 64-bit integer after trimming spaces; null when it does not parse."""
    t = F.trim(_col(col))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def parse_int(col) -> Column:
    """Text to a 32-bit integer after trimming spaces; null when it does not parse."""
    t = F.trim(_col(col))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def parse_double(col) -> Column:
    """Text to a double after trimming spaces; null when it does not parse."""
    return F.trim(_col(col)).try_cast("double")


PARSERS = {"bigint": parse_long, "int": parse_int, "double": parse_double}


def format_record(cols, sep: str = "::") -> Column:
    """Join values into one text record; nulls print as ``null``.

    Doubles render as Java does (``4.0``, ``3.3333333333333335``).
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols])
