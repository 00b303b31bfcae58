"""Customers linked through shared delivery addresses, grouped transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions.text import squash
from routehouse.operators.components import connected_components
from routehouse.sources.raw import read_raw
from routehouse.sources.records import delivery_records, order_documents, valid


def user_address_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (user, normalised address) pairs of delivered orders, any order version."""
    deliveries = (valid(delivery_records(read_raw(spark, source_dir, "delivery_feed")))
                  .where(F.col("address").isNotNull() & F.col("order_id").isNotNull())
                  .select("order_id", squash(F.col("address")).alias("address")).distinct())
    orders = (valid(order_documents(read_raw(spark, source_dir, "order_docs")))
              .where(F.col("user_id").isNotNull())
              .select(F.col("object_id").alias("order_id"), "user_id").distinct())
    return deliveries.join(orders, "order_id").select("user_id", "address").distinct()


def shared_address_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users in groups of two or more linked by shared (normalised) delivery addresses.

    Each user of an address is tied to its smallest user, so an address that
    thousands share gives as many links as it has users.
    """
    edges = user_address_edges(spark, source_dir)
    hubs = edges.groupBy("address").agg(F.min("user_id").alias("hub"))
    labels = connected_components(edges.join(hubs, "address").select(F.col("user_id").alias("a"), F.col("hub").alias("b")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size")
