"""Continuous outbox replication: every source row exactly once, across stops and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.sinks import append
from routehouse.streaming.common import file_stream, run_until_caught_up, stored

OUTBOX_SCHEMA = "id bigint, event_ts timestamp_ntz, event_type string, event_value string"


def new_rows(spark: SparkSession, batch: DataFrame, target: str, key: str = "id") -> DataFrame:
    """Rows of the batch whose key the target does not hold yet.

    Only the target keys inside the batch's key range are read, which Parquet
    statistics prune to the files that can overlap.
    """
    rows = batch.dropDuplicates([key])
    existing = stored(spark, target)
    if existing is None:
        return rows
    bounds = rows.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        return rows
    keys = existing.select(key).where(F.col(key).between(bounds["lo"], bounds["hi"]))
    return rows.join(keys, key, "left_anti")


def replicate_outbox_stream(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Replicate newly landed outbox files into ``target``; safe to stop, restart and replay."""
    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            append(new_rows(spark, batch, target).select("id", "event_ts", "event_type", "event_value"), target)
        finally:
            batch.unpersist()

    run_until_caught_up(file_stream(spark, landing, OUTBOX_SCHEMA), checkpoint, merge)
