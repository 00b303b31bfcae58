"""Exact order statistics per group without collecting a group into memory.

Pass one counts rows per (group, value bucket) with a partial aggregate and
finds, for each group, the bucket holding the wanted rank.  Pass two ranks
only the rows of that bucket.  No task ever holds a whole group, only the one
bucket that contains the answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile_disc(df: DataFrame, groups: Sequence[str], value: str, q: str,
                          bucket: Column, out: str) -> DataFrame:
    """Per group, the smallest value v with at least ``q`` of the values <= v.

    That is the value at 1-based position ``ceil(q * n)`` in sorted order
    (``q`` is given as decimal text, so the position is computed exactly).
    ``bucket`` must be monotone in ``value`` (for example ``floor(value)``).
    """
    keys = list(groups)
    rows = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull()).withColumn("_b", bucket)
    hist = rows.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_b")
    hist = (hist.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    target = F.greatest(F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(Decimal(q))), F.lit(1))
    chosen = (hist.withColumn("_k", target)
              .where((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_c") < F.col("_k")))
              .select(*keys, "_b", (F.col("_k") - (F.col("_upto") - F.col("_c"))).alias("_r")))
    inside = rows.join(chosen, [*keys, "_b"])
    ranked = inside.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy("_v")))
    return ranked.where(F.col("_rn") == F.col("_r")).select(*keys, F.col("_v").alias(out))
