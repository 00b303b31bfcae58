"""Lasting surrogate keys for new rows, without funnelling them through one task.

New rows are range-partitioned on a total order and numbered inside each
partition; a tiny table of per-partition counts (one row per partition, so its
size is bounded by the partition count) gives each partition its offset.  The
partitioned rows are written first, because Spark samples the partitions' bounds
anew whenever it computes them, and counts and rows must see the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routehouse.sinks import written


def id_month(key: Column | str) -> Column:
    """The month (yyyymm) in which an object id was made, or 0 for any other key.

    Object ids start with their creation time in seconds.  As a partition column
    this puts all rows of one key in one partition whenever they arrive, and keys
    made around the same time side by side.
    """
    key = F.col(key) if isinstance(key, str) else key
    made = F.timestamp_seconds(F.conv(F.substring(key, 1, 8), 16, 10).cast("bigint"))
    return F.when(key.rlike("^[0-9a-f]{24}$"), F.year(made) * 100 + F.month(made)).otherwise(0)


def assign_ids(rows: DataFrame, order: Sequence[Column | str], start: int | Column = 0,
               id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number ``rows`` ``start + 1, start + 2, ...`` in ``order`` (which must be total)."""
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (rows.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    ranged = written(ranged, "numbered")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (base + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_pid", "_pos", "_offset"))

