"""Pick one row per key, and keep only the rows where a key's value changes.

``first_per_key``/``last_per_key`` use an aggregate of a struct rather than a
ranking window: the aggregate combines map-side, so a key holding a large share
of the rows is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg) -> DataFrame:
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    picked = df.groupBy(*keys).agg(agg(F.struct(ordering.alias("_ord"), F.struct(*rest).alias("_row"))).alias("_best"))
    return picked.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the smallest ``order`` tuple for each key (nulls sort first)."""
    return _pick(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key."""
    return _pick(df, keys, order, F.max)


def change_rows(df: DataFrame, key: str, order: Sequence[Column | str], value: Column | str) -> DataFrame:
    """Rows whose ``value`` differs from the previous row of the same key.

    The first row of each key is kept; exact repeats collapse; A, B, A keeps all
    three.  Partitioned by key, so per-key histories must be dimension-sized.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    # Exact repeats never start a run; collapsing them first (combined map-side) keeps a key that arrives
    # in many identical copies from landing whole in one window task.
    named = [c for c in order if isinstance(c, str)]
    if isinstance(value, str) and len(named) == len(order):
        df = df.dropDuplicates([key, *named, value])
    w = Window.partitionBy(key).orderBy(*order)
    prev = F.lag(value_col).over(w)
    first = F.row_number().over(w) == 1
    return (df.withColumn("_changed", first | ~prev.eqNullSafe(value_col))
              .where("_changed").drop("_changed"))


def absent_rows(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose keys are not stored yet; null keys equal each other.

    The batch's keys are looked up among the stored rows first.  A small written
    batch is sent to them, so the stored table is read in place, not shuffled.
    The first batch of a table isn't compared with anything.
    """
    if existing.isEmpty():
        return batch
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    renamed = [F.col(k).alias(f"_{k}") for k in keys]
    known = existing.select(*keys).join(batch.select(*renamed), same, "left_semi")
    return batch.join(known.select(*renamed), same, "left_anti")


def insert_if_absent(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of ``batch`` for each key that is not stored yet; null keys equal each other."""
    return absent_rows(batch.dropDuplicates(list(keys)), existing, keys)


def high_water_mark(df: DataFrame | None, key: str, initial=None):
    """The greatest ``key`` stored, or ``initial`` for a missing or empty table (one value to the driver)."""
    if df is None:
        return initial
    top = df.agg(F.max(key)).first()[0]
    return initial if top is None else top
