"""Readers for the raw input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "courier_feed", "restaurant_feed", "delivery_feed",
    "order_docs", "user_docs", "restaurant_docs",
    "bonus_outbox", "bonus_users", "bonus_ranks",
)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``{folder}/{name}.parquet``.

    Raw rows carry JSON text whose parsing dominates the cost.  A table stored as
    one file with one row group is one scan task.  For such tables, set
    ``spark.routehouse.spreadScans`` to a number of tasks: rows are then dealt out
    before they are parsed.  Leave it unset for tables of many files, which
    would only be shuffled for nothing.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    tasks = int(spark.conf.get("spark.routehouse.spreadScans", "0"))
    return df.repartition(tasks) if tasks else df
