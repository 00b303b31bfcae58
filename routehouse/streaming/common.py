"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from routehouse.sinks import exists


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which custom stateful operators need."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def file_stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int = 1000) -> DataFrame:
    """New Parquet files under ``landing`` (one sub-folder per arrival), oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{landing.rstrip('/')}/*"))


def run_until_caught_up(stream: DataFrame, checkpoint: str, batch_fn: Callable | None = None,
                        sink: dict | None = None) -> None:
    """Process everything that has landed, then stop; progress stays in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        sink = sink or {}
        writer = writer.outputMode(sink.get("mode", "append")).format(sink.get("format", "parquet"))
        writer = writer.option("path", sink["path"])
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write.

    Each write is one committed Spark job, so a folder that exists holds whole
    batches only (partition overwrites leave no marker file at the root).
    """
    return spark.read.parquet(path) if exists(spark, path) else None
