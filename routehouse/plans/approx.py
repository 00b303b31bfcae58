"""Approximate reports that stay cheap at scale: sketches instead of exact distinct sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions.text import squash
from routehouse.plans.reports import delivery_fact
from routehouse.sources.raw import read_raw
from routehouse.sources.records import delivery_records, order_documents, valid

# HyperLogLog++ relative standard deviation; 3% error is then six standard deviations.
DISTINCT_RSD = 0.005
# percentile_approx accuracy; the rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.002
LIGHT_SHARE = 0.001


def approx_daily_customers(spark: SparkSession, source_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers (by order date) and delivery addresses (by delivery date) per day."""
    orders = valid(order_documents(read_raw(spark, source_dir, "order_docs")))
    customers = (orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
                 .groupBy(F.to_date("order_date").alias("day"))
                 .agg(F.approx_count_distinct("user_id", rsd).alias("customers_est")))
    deliveries = valid(delivery_records(read_raw(spark, source_dir, "delivery_feed")))
    addresses = (deliveries.where(F.col("address").isNotNull())
                 .groupBy(F.to_date("delivery_ts").alias("day"))
                 .agg(F.approx_count_distinct("address", rsd).alias("addresses_est")))
    return customers.join(addresses, "day", "full").select(
        "day", F.coalesce("customers_est", F.lit(0)).cast("double").alias("customers_est"),
        F.coalesce("addresses_est", F.lit(0)).cast("double").alias("addresses_est"))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of delivered order value per month, within a small rank error."""
    fact = delivery_fact(spark, source_dir)
    q = F.percentile_approx(F.col("sum").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (fact.groupBy(F.year("delivery_ts").alias("year"), F.month("delivery_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
            .select("year", "month", "deliveries", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised addresses receiving at least 0.2% of all delivery records.

    Counts are combined map-side per address, so even an address holding a
    third of all rows is reduced before the shuffle; the cut-off sits between
    the 0.1% and 0.2% marks, and counts are exact.
    """
    recs = valid(delivery_records(read_raw(spark, source_dir, "delivery_feed"))).where(F.col("address").isNotNull())
    counts = recs.groupBy(squash(F.col("address")).alias("address")).agg(F.count(F.lit(1)).alias("rows_est"))
    total = recs.count()
    cutoff = total * (HEAVY_SHARE + LIGHT_SHARE) / 2
    return counts.where(F.col("rows_est") >= F.lit(cutoff))
