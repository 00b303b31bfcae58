"""Exact decimal arithmetic for money and ratings.

Python float literals would turn decimal columns into doubles, so every
constant here is a ``Decimal``; every measure is computed exactly and rounded
once, half away from zero, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: str, type_name: str | None = None) -> Column:
    """A decimal literal (never a double)."""
    lit = F.lit(Decimal(value))
    return lit.cast(type_name) if type_name else lit


def cents(value: Column, type_name: str = "decimal(14,2)") -> Column:
    """Round half away from zero to two places, then fit the target type."""
    return F.round(value, 2).cast(type_name)


def exact_mean(total: Column, count: Column) -> Column:
    """Decimal mean of integer values: ``sum / count`` without a double step."""
    return total.cast("decimal(20,0)") / count.cast("decimal(20,0)")


def larger(value: Column, floor: Column) -> Column:
    """The share when it exceeds the minimum, else the minimum."""
    return F.when(value > floor, value).otherwise(floor)
