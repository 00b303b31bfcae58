"""Tables with one row per key, kept current as batches arrive in any order.

Of all rows ever merged for a key, the table holds the first or the last in a
given order.  So merging a batch twice, or batches in another order, leaves the
same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.operators.dedup import first_per_key, last_per_key
from routehouse.operators.keys import id_month
from routehouse.operators.updates import in_partitions
from routehouse.sinks import append, exists, rewrite_partitions, written


@dataclass
class Changes:
    """What a batch changes: rows to store, and the stored rows they replace."""

    new: DataFrame
    old: DataFrame


@dataclass
class CurrentRows:
    """The table at ``path``, whose rows are told apart by ``keys``.

    ``order`` decides which of a key's rows stays, the last one or, unless
    ``newest``, the first; among rows equal in it, the greatest or smallest as a
    whole.  The table is partitioned by the month in which the first key was made
    (see ``id_month``) and by the columns ``by``.  A batch is compared only with the
    partitions of its keys.  New keys are appended; only partitions that hold a
    row to replace are rewritten.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str]
    newest: bool = True
    by: Sequence[str] = ()

    @property
    def partitions(self) -> list[str]:
        return ["id_month", *self.by]

    def read(self) -> DataFrame | None:
        """The stored rows, or None before the first batch."""
        return self.spark.read.parquet(self.path) if exists(self.spark, self.path) else None

    def _chosen(self, rows: DataFrame) -> DataFrame:
        pick = last_per_key if self.newest else first_per_key
        return pick(rows, self.keys, self.order)

    def compare(self, batch: DataFrame) -> Changes:
        """What merging ``batch`` would change; nothing is stored yet."""
        arrived = written(self._chosen(batch.withColumn("id_month", id_month(self.keys[0]))), "arrived")
        stored = self.read()
        if stored is None:
            return Changes(arrived, arrived.limit(0))
        months = [r[0] for r in arrived.select("id_month").distinct().collect()]
        known = written(stored.select(*arrived.columns).where(F.col("id_month").isin(months))
                        .join(arrived.select(*self.keys), list(self.keys), "left_semi"), "known")
        chosen = written(self._chosen(arrived.unionByName(known)).select(*arrived.columns), "chosen")
        return Changes(written(chosen.exceptAll(known), "new"), written(known.exceptAll(chosen), "old"))

    def store(self, changes: Changes) -> None:
        """Write what ``compare`` found.  Stopped midway, it is completed by merging the batch again."""
        new, old, by = changes.new, changes.old, self.partitions
        outdated = [tuple(r) for r in old.select(*by).distinct().collect()]
        rewritten = in_partitions(outdated, by)
        if outdated:
            rest = self.read().where(rewritten).select(*new.columns).exceptAll(old)
            rewrite_partitions(rest.unionByName(new.where(rewritten)), self.path, by, outdated)
        added = new.where(~rewritten)
        if not added.isEmpty():
            append(added.hint("rebalance", *by), self.path, by)

    def merge(self, batch: DataFrame) -> None:
        self.store(self.compare(batch))
