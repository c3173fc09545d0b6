"""Guarded arithmetic used by the metric operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
