"""Monthly refreshes of the order snapshot, and what each of them changed.

Systems that follow the snapshot need the orders that a refresh added or
changed, not the whole table.  A refresh reads only the documents updated since
the last one: each supersedes what the snapshot has of its order, and all other
rows are carried over.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions import jsonpaths as J
from routehouse.functions.timeparts import ntz
from routehouse.operators.keys import id_month
from routehouse.plans.snapshots import latest_before
from routehouse.session import job_folder
from routehouse.sinks import TimedSnapshots, append, written
from routehouse.sources.raw import read_raw
from routehouse.sources.records import order_documents, valid

REFRESHES = tuple(datetime(2022 + m // 12, m % 12 + 1, 1) for m in range(7, 22))
# A JSON string, or a whole number written with a fraction of zero.
STRING_OR_WHOLE = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9]+)\.0(?![0-9])'


def _fields(text: Column) -> Column:
    """Each top-level field of a JSON object as text that is the same for equal values."""
    return F.transform_values(J.parse_object(text), lambda _, v: F.regexp_replace(F.to_json(v), STRING_OR_WHOLE, "$1$2"))


def changed_rows(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new or have another value than in ``before``, with the fields that differ.

    Values are compared as parsed JSON: the order of keys doesn't count, nor how a
    number is written (except that one of ten million or more with an exponent
    differs from the same number without).  A later ``update_ts`` alone is no change.
    """
    if before is None:
        return after.select(F.col("object_id").alias("order_id"), "update_ts", F.lit("added").alias("change"),
                            F.lit(None).cast("string").alias("changed_fields"))
    both = after.join(before.select("object_id", F.col("object_value").alias("_before")), "object_id", "left")
    # In a generator the texts are parsed once, however often the fields are read.
    both = both.select("*", F.inline(F.array(F.struct(_fields(F.col("_before")).alias("_old"), _fields(F.col("object_value")).alias("_new")))))
    names = F.array_sort(F.array_union(F.map_keys("_old"), F.map_keys("_new")))
    differ = F.filter(names, lambda k: ~F.try_element_at("_old", k).eqNullSafe(F.try_element_at("_new", k)))
    return (both.withColumn("changed_fields", F.array_join(differ, ","))
            .where("_before IS NULL OR changed_fields != ''")
            .select(F.col("object_id").alias("order_id"), "update_ts",
                    F.when(F.col("_before").isNull(), "added").otherwise("changed").alias("change"), "changed_fields"))


def refresh(snapshots: TimedSnapshots, docs: DataFrame, as_of: datetime) -> DataFrame:
    """Bring the snapshot up to ``as_of`` and return the rows that this added or changed.

    Updated orders are looked up only among those made in the same months; all
    others are carried over without a comparison.
    """
    before, since = snapshots.read(), snapshots.latest()
    recent = docs if since is None else docs.where(F.col("update_ts") >= ntz(since))
    recent = written(latest_before(recent, as_of, "bonus_grant"), "updated-orders")
    if before is None:
        near, carried = None, []
    else:
        same_month = id_month("object_id").isin([r[0] for r in recent.select(id_month("object_id")).distinct().collect()])
        near = before.where(same_month)
        carried = [before.where(~same_month), near.join(recent, "object_id", "left_anti")]
    changes = written(changed_rows(near, recent), "order-changes")
    snapshots.refresh(reduce(DataFrame.unionByName, carried, recent), as_of)
    return changes


def order_snapshot_changes(spark: SparkSession, source_dir: str, refreshes: Sequence[datetime] = REFRESHES) -> DataFrame:
    """Orders that each monthly refresh of the order snapshot added or changed."""
    folder = job_folder(spark, "order-snapshots")
    docs = valid(order_documents(read_raw(spark, source_dir, "order_docs")))
    docs = docs.select("object_id", "update_ts", "bonus_grant", "payload", "reason", F.trunc("update_ts", "month").alias("month"))
    append(docs.hint("rebalance", "month"), f"{folder}/documents", ["month"])
    docs = spark.read.schema(docs.schema).parquet(f"{folder}/documents")
    snapshots, changes = TimedSnapshots(spark, f"{folder}/orders"), []
    for as_of in refreshes:
        since = snapshots.latest()
        recent = docs.where(F.col("month") < F.lit(as_of.date()))
        recent = recent if since is None else recent.where(F.col("month") >= F.trunc(F.lit(since.date()), "month"))
        changes.append(refresh(snapshots, recent, as_of).select(ntz(as_of).alias("refreshed_at"), "*"))
    return reduce(DataFrame.unionByName, changes)
