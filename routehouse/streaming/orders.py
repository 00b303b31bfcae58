"""One current row per order, maintained from order documents arriving in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions import jsonpaths as J
from routehouse.operators.upserts import CurrentRows
from routehouse.sources.records import order_documents, valid
from routehouse.streaming.common import file_stream, run_until_caught_up

DOC_SCHEMA = "doc string"
STATE_COLUMNS = ("order_id", "update_ts", "final_status", "user_id", "restaurant_id", "cost", "statuses")


def order_state_rows(docs: DataFrame) -> DataFrame:
    recs = valid(order_documents(docs))
    return recs.select(F.col("object_id").alias("order_id"), "update_ts", "final_status", "user_id",
                       "restaurant_id", J.money(J.field(F.col("obj"), "cost")).alias("cost"),
                       F.when(F.col("statuses").isNotNull(), F.size("statuses")).alias("statuses"), "bonus_grant")


def maintain_latest_orders(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Upsert the newest version of each order; an older version arriving later changes nothing.

    New orders are appended.  Only partitions in which an order changes are rewritten.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        CurrentRows(spark, target, ["order_id"], ["update_ts", "bonus_grant"]).merge(order_state_rows(batch))

    run_until_caught_up(file_stream(spark, landing, DOC_SCHEMA), checkpoint, merge)
