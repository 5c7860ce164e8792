"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, decimals: int = 3) -> Column:
    """Round as NumPy does: scale, round half to even, unscale.

    ``rint`` on the scaled double reproduces NumPy's result bit for bit, which
    Spark's ``round`` (half up on the decimal expansion) does not.
    """
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: Column) -> Column:
    """NaN is a value in Spark but a missing reading here."""
    return F.when(~F.isnan(c), c)
