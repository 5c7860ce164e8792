"""Column helpers for contract metadata text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattgrid.functions.text import PLAIN_NUMBER

# Marker the metadata export uses for a missing value.
MISSING = "NA"


def parse_mixed_date(c: Column) -> Column:
    """Contract date text to a date.

    Text containing '/' is day/month/year with 1- or 2-digit day and month; text
    containing '-' (and no '/') is year-month-day.  Anything else, or an impossible
    date such as 31/02 or day 32, gives null.
    """
    return (F.when(c.contains("/"), F.try_to_date(c, "d/M/yyyy"))
            .when(c.contains("-"), F.try_to_date(c, "yyyy-M-d")))


def null_if_missing(c: Column) -> Column:
    """Exactly 'NA' becomes null; everything else is kept untouched."""
    return F.when(c == F.lit(MISSING), F.lit(None).cast("string")).otherwise(c)


def parse_power(c: Column) -> Column:
    """Contracted power text to kW; null unless it is a plain number ('3,45' is not)."""
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def pad_postal_code(c: Column) -> Column:
    """Restore a leading zero lost from a 4-character postal code."""
    return F.when(F.length(c) == 4, F.concat(F.lit("0"), c)).otherwise(c)
