"""How vehicles and restaurants perform: speed, ratings, payouts and what the company keeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions import jsonpaths as J
from routehouse.functions.money import cents, dec, exact_mean
from routehouse.functions.timeparts import minutes_between, month_start
from routehouse.operators.dedup import absent_rows, last_per_key
from routehouse.operators.keys import id_month
from routehouse.operators.updates import update_from
from routehouse.plans.ledger import PROCESSING_FEE, TIP_SHARE, price_deliveries, tariff
from routehouse.plans.reports import delivery_fact, latest_orders
from routehouse.session import job_folder
from routehouse.sinks import append, exists, written
from routehouse.sources.raw import read_raw
from routehouse.sources.records import feed_records, order_documents, valid

VEHICLES = "courier_id string, vehicle string, fetched_at timestamp_ntz, page_offset int, id_month int"


def update_vehicles(spark: SparkSession, path: str, feed: DataFrame) -> int:
    """Bring the stored vehicle of each courier up to date with snapshot records.

    The latest record that names a vehicle decides; records without one change
    nothing, and neither do records older than the one that set the stored vehicle.
    So the same records, or an earlier snapshot that comes late, can be given again.
    Returns the number of partitions rewritten.
    """
    records = valid(feed_records(feed)).select(F.col("object_id").alias("courier_id"), J.as_string(J.field(F.col("obj"), "vehicle")).alias("vehicle"),
                                               "fetched_at", "page_offset")
    latest = written(last_per_key(records, ["courier_id"], [F.col("vehicle").isNotNull(), "fetched_at", "page_offset", "vehicle"]), "vehicles")
    stored = spark.read.schema(VEHICLES).parquet(path) if exists(spark, path) else spark.createDataFrame([], VEHICLES)
    fresh = absent_rows(latest.select("courier_id"), stored, ["courier_id"])
    unset = [F.lit(None).cast(t).alias(c) for c, t in (("vehicle", "string"), ("fetched_at", "timestamp_ntz"), ("page_offset", "int"))]
    append(written(fresh.select("courier_id", *unset, id_month("courier_id").alias("id_month")), "couriers"), path, ["id_month"])
    position = lambda t: F.struct(F.col(f"{t}.fetched_at"), F.col(f"{t}.page_offset"), F.col(f"{t}.vehicle"))
    newer = (latest.where("vehicle IS NOT NULL").alias("new").join(spark.read.schema(VEHICLES).parquet(path).alias("old"), "courier_id")
             .where(F.col("old.vehicle").isNull() | (position("new") > position("old"))).select("courier_id", "new.*"))
    changes = written(newer.select("courier_id", "vehicle", "fetched_at", "page_offset"), "changes")
    return update_from(spark.read.schema(VEHICLES).parquet(path), path, changes, ["courier_id"], ["id_month"])


def _priced(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery fact with each delivery's payout (0 if unknown) and month."""
    return (price_deliveries(delivery_fact(spark, source_dir), tariff(spark))
            .withColumn("payout", F.coalesce("payout", F.lit(0).cast("decimal(20,4)"))).withColumn("month", month_start("delivery_ts")))


def vehicle_performance_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries, speed, rating and courier reward of each kind of vehicle, by month."""
    path = f"{job_folder(spark, 'vehicles')}/courier_vehicles"
    update_vehicles(spark, path, read_raw(spark, source_dir, "courier_feed"))
    vehicles = spark.read.parquet(path).select("courier_id", "vehicle")
    ordered = latest_orders(read_raw(spark, source_dir, "order_docs"), "order_date").select(F.col("object_id").alias("order_key"), "order_date")
    rows = _priced(spark, source_dir).join(vehicles, "courier_id", "left").join(ordered, "order_key", "left")
    return rows.groupBy("vehicle", "month").agg(
        F.count_distinct("courier_id").alias("couriers"), F.count("*").alias("deliveries"),
        F.avg(minutes_between(F.col("delivery_ts"), F.col("order_date"))).alias("avg_minutes"),
        cents(exact_mean(F.sum(F.col("rate").cast("bigint")), F.count("*")), "decimal(4,2)").alias("rate_avg"),
        cents(F.sum("payout") + F.sum("tip_sum") * dec(TIP_SHARE), "decimal(20,2)").alias("reward"))


def _sum(amount: Column, name: str) -> Column:
    return cents(F.sum(amount), "decimal(20,2)").alias(name)


def restaurant_margin_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the company keeps of each restaurant's deliveries after paying the couriers, by month."""
    docs = valid(order_documents(read_raw(spark, source_dir, "order_docs"))).where("restaurant_id IS NOT NULL")
    restaurants = last_per_key(docs.select(F.col("object_id").alias("order_key"), "restaurant_id", "update_ts", "bonus_grant"),
                               ["order_key"], ["update_ts", "bonus_grant"]).select("order_key", "restaurant_id")
    fee = F.col("sum") * dec(PROCESSING_FEE)
    margin = fee - F.col("payout") + F.col("tip_sum") * (dec("1.00") - dec(TIP_SHARE))
    return (_priced(spark, source_dir).join(restaurants, "order_key", "left").groupBy("restaurant_id", "month")
            .agg(F.count("*").alias("deliveries"), _sum(F.col("sum"), "order_value"), _sum(fee, "processing_fee"),
                 _sum(F.col("payout"), "courier_payout"), _sum(margin, "margin"), F.count_if(margin < 0).alias("loss_deliveries")))
