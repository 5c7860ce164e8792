"""Column helpers for raw text: trimming, field access, file names, plain numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a raw line: space, tab, CR, LF, VT, FF.
WHITESPACE = " \t\r\n\x0b\x0c"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_ws(c: Column) -> Column:
    """Remove white space, carriage returns included, at both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def split_fields(c: Column, sep: str = ";") -> Column:
    """Split on a literal separator, keeping empty trailing fields."""
    return F.split(c, "\\" + sep if sep in ".|;" else sep, -1)


def field_at(fields: Column, index: Column | int) -> Column:
    """0-based field of a split line; null when the line is too short."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.get(fields, idx)


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def is_plain_number(c: Column) -> Column:
    return strip_ws(c).rlike(PLAIN_NUMBER)


def blank_or_number(c: Column) -> Column:
    """True when a field is absent, blank or a plain number."""
    return is_blank(c) | F.coalesce(is_plain_number(c), F.lit(False))


def parse_number(c: Column) -> Column:
    """Plain number text to double; blank or malformed text gives null."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def prefix_before(c: Column, sep: str) -> Column:
    """Text before the first occurrence of ``sep`` (whole text if absent)."""
    return F.substring_index(c, sep, 1)


def format_number(c: Column) -> Column:
    """Default text of a double (e.g. '278.0', '0.705'); it reads back as the same value."""
    return c.cast("string")
