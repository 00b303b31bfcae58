"""The staging (envelope) layer: ``object_id, object_ts, object_value``.

Payloads are compared as parsed JSON through their canonical text, so key
order and spacing never create a new staged row while any change of a value,
including string case or white space, does.  Each function here computes the
staged table from the complete raw input in one pass; the incremental loads
in ``routehouse.plans.warehouse`` append the same rows batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.operators.dedup import change_rows, first_per_key
from routehouse.sources.raw import read_raw
from routehouse.sources.records import (delivery_records, feed_records, order_documents,
                                        user_documents, valid)

ENVELOPE = ("object_id", "object_ts", "object_value")


def staged_snapshot_feed(feed: DataFrame) -> DataFrame:
    """A row for each courier or restaurant's first payload and each change of it."""
    recs = valid(feed_records(feed))
    changes = change_rows(recs, "object_id", ["fetched_at", "page_offset", "record"], "payload")
    return changes.select("object_id", F.col("fetched_at").alias("object_ts"),
                          F.col("payload").alias("object_value"))


def staged_deliveries(records: DataFrame) -> DataFrame:
    """One row per distinct (delivery_id, payload), timed by its earliest-fetched record."""
    recs = valid(records).select(F.col("delivery_id").alias("object_id"),
                                 F.col("payload").alias("object_value"),
                                 "delivery_ts", "fetched_at", "window_start", "page_offset")
    first = first_per_key(recs, ["object_id", "object_value"],
                          ["fetched_at", "window_start", "page_offset", "delivery_ts"])
    return first.select("object_id", F.col("delivery_ts").alias("object_ts"), "object_value")


def staged_orders(docs: DataFrame) -> DataFrame:
    """One row per distinct (order id, payload) at its earliest update time.

    Fields read from the payload ride along, since they are functions of it.
    """
    recs = valid(order_documents(docs))
    return (recs.groupBy(F.col("object_id"), F.col("payload").alias("object_value"),
                         "user_id", "restaurant_id", "first_status")
            .agg(F.min("update_ts").alias("object_ts")))


def staged_users(docs: DataFrame) -> DataFrame:
    """A row for each user's first document and each change of payload, in time order."""
    recs = valid(user_documents(docs))
    changes = change_rows(recs, "object_id", ["update_ts", "doc"], "payload")
    return changes.select("object_id", F.col("update_ts").alias("object_ts"),
                          F.col("payload").alias("object_value"))


def stage_courier_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier staging table from every REST snapshot."""
    return staged_snapshot_feed(read_raw(spark, source_dir, "courier_feed"))


def stage_restaurant_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant staging table from every REST snapshot."""
    return staged_snapshot_feed(read_raw(spark, source_dir, "restaurant_feed"))


def stage_delivery_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery staging table over all request windows."""
    return staged_deliveries(delivery_records(read_raw(spark, source_dir, "delivery_feed")))


def stage_order_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order staging table over every day of updates."""
    return staged_orders(read_raw(spark, source_dir, "order_docs")).select(*ENVELOPE)


def stage_user_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """User staging table over every day of updates."""
    return staged_users(read_raw(spark, source_dir, "user_docs"))
