"""Type-2 histories: versions as maximal runs of equal attributes, and as-of lookups.

A version starts at the first record of a run of records whose tracked
attributes are equal, and ends where the key's next version starts; the last
one is open and ends at ``OPEN_END``.  Versions are rebuilt from the whole
history of every touched key, so a late record splits history by time, not by
arrival, and each key always has one open version and no overlaps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routehouse.functions.timeparts import OPEN_END, ntz, open_end

BEGINNING = datetime(1, 1, 1)


def versions_from_runs(records: DataFrame, key: str, attrs: Sequence[str], ts: str,
                       order: Sequence[Column | str]) -> DataFrame:
    """Collapse ordered records into versions ``key, *attrs, startdate, enddate``.

    ``order`` is the full per-key ordering of the records (time first, then
    tie-breakers).  Equality of attributes is exact (null-safe).
    """
    value = F.struct(*[F.col(a) for a in attrs])
    # Identical records (same key, time, tie-breakers and attributes) cannot start a version; collapse them
    # first so repeated copies of a key are combined map-side instead of sorted in one task.
    named = [c for c in order if isinstance(c, str)]
    if len(named) == len(order):
        records = records.dropDuplicates(list(dict.fromkeys([key, ts, *named, *attrs])))
    w = Window.partitionBy(key).orderBy(*order)
    starts = (records
              .withColumn("_prev", F.lag(value).over(w))
              .withColumn("_first", F.row_number().over(w) == 1)
              .where(F.col("_first") | ~F.col("_prev").eqNullSafe(value))
              .select(key, *attrs, F.col(ts).alias("startdate"), F.row_number().over(w).alias("_seq")))
    return close_versions(starts, key, order_by=["startdate", "_seq"]).drop("_seq")


def close_versions(versions: DataFrame, key: str, order_by: Sequence[str] = ("startdate",)) -> DataFrame:
    """Set each version's ``enddate`` to the start of the key's next version."""
    w = Window.partitionBy(key).orderBy(*order_by)
    return versions.withColumn("enddate", F.coalesce(F.lead("startdate").over(w), open_end()))


def current_versions(versions: DataFrame) -> DataFrame:
    """Open versions only (end equal to the sentinel, or null)."""
    return versions.where(F.coalesce(F.col("enddate"), open_end()) == open_end())


def with_validity(versions: DataFrame, key: str) -> DataFrame:
    """Add ``valid_from``/``valid_to``: the first version is valid from the beginning of time.

    With these bounds an as-of lookup is one equi-join on the key plus a range
    condition that matches exactly one version: the latest that started at or
    before the event, else the earliest.
    """
    # Of versions that start together, only one may reach back, or an earlier event would match them all.
    w = Window.partitionBy(key).orderBy("startdate", "enddate")
    return (versions
            .withColumn("valid_from", F.when(F.row_number().over(w) == 1,
                                             ntz(BEGINNING))
                        .otherwise(F.col("startdate")))
            .withColumn("valid_to", F.col("enddate")))


def asof_join(facts: DataFrame, fact_key: str, fact_ts: str, versions: DataFrame, version_key: str,
              columns: Sequence[tuple[str, str]], how: str = "left") -> DataFrame:
    """Attach, for each fact row, columns of the version valid at ``fact_ts``.

    ``versions`` must carry ``valid_from``/``valid_to`` (see ``with_validity``);
    ``columns`` lists ``(version column, output name)`` pairs.
    """
    v = versions.select(F.col(version_key).alias("_vk"), "valid_from", "valid_to",
                        *[F.col(src).alias(dst) for src, dst in columns])
    cond = ((F.col(fact_key) == F.col("_vk")) & (F.col("valid_from") <= F.col(fact_ts))
            & (F.col(fact_ts) < F.col("valid_to")))
    return facts.join(v, cond, how).drop("_vk", "valid_from", "valid_to")


__all__ = ["OPEN_END", "BEGINNING", "versions_from_runs", "close_versions", "current_versions",
           "with_validity", "asof_join"]
