"""Running totals over groups of any size, with no group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routehouse.llm.common import parts


def running_totals(df: DataFrame, by: list[str], order: str, tie: list[str], amount: str, rows: int,
                   rows_per_range: int = 50_000) -> DataFrame:
    """Add what the earlier rows of the group hold: ``before`` (their amounts) and ``place`` (their number).

    ``order`` is a hash column with values from 0 to 2**63 - 1.  Even ranges of it
    are totalled first, and each range then starts from the sum of those before it.
    """
    ranges = parts(rows, rows_per_range)
    df = df.withColumn("_range", F.shiftright(F.shiftright(order, 32) * ranges, 31))
    sums = df.groupBy(*by, "_range").agg(F.sum(amount).alias("_sum"), F.count("*").alias("_count"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*by, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_from"),
                         F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(*by, "_range").orderBy(order, *tie)
    matches = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in [*by, "_range"]]
    totals = df.select("*", (F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(amount)).alias("_in"),
                       (F.row_number().over(inside) - 1).alias("_row"))
    condition = matches[0]
    for m in matches[1:]:
        condition &= m
    kept = [F.col(f"r.{c}") for c in df.columns if c != "_range"]
    return totals.alias("r").join(starts.alias("s"), condition).select(
        *kept, (F.col("_in") + F.col("_from")).alias("before"), (F.col("_row") + F.col("_first")).alias("place"))


def shuffled(*columns: str, seed: int = 0):
    """A random but repeatable order: a hash from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)
