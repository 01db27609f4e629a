"""Null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def decimal_mean(total: Column, count: Column, precision: int = 14, scale: int = 6) -> Column:
    """The mean of decimals from their sum and count, typed as Spark types ``avg`` of a decimal.

    Used where a plan pre-aggregates partial sums before a join: the quotient is rounded half up
    to ``scale`` digits exactly like ``avg``. Null when the count is 0.
    """
    exact = F.try_divide(total.cast(DecimalType(38, 12)), count.cast(DecimalType(20, 0)))
    return F.round(exact, scale).cast(DecimalType(precision, scale))
