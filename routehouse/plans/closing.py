"""Monthly settlement, and late deliveries added to a warehouse loaded day by day."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions.timeparts import month_start, ntz
from routehouse.operators.dedup import first_per_key, insert_if_absent
from routehouse.operators.history import current_versions
from routehouse.plans.facts import FACT_COLUMNS, FETCH_ORDER, fact_deliveries
from routehouse.plans.histories import courier_lookup, feed_versions
from routehouse.plans.ledger import (LEDGER_COLUMNS, SUM_COLUMNS, ledger_measures, ledger_sums, price_deliveries,
                                     read_ledger, refresh_names, settlement_period, tariff)
from routehouse.plans.warehouse import daily_load_fact, first_known, orders_with_known_sides
from routehouse.session import job_folder
from routehouse.sinks import append, overwrite_partitions
from routehouse.sources.raw import read_raw
from routehouse.sources.records import delivery_records, valid

FIRST_MONTH = date(2022, 6, 1)
LAST_MONTH = date(2023, 9, 1)
PERIOD = ["settlement_year", "settlement_month"]


def next_month(month: date) -> date:
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


def deliveries_by_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivery from its first record that was complete when the month of the delivery closed.

    Complete means: the request window had started, the order with its user and
    restaurant was known, and so was the courier.
    """
    orders = orders_with_known_sides(spark, source_dir)
    ready = (orders.where("first_status IS NOT NULL AND u_known IS NOT NULL AND r_known IS NOT NULL")
             .groupBy(F.col("object_id").alias("order_id"))
             .agg(F.min(F.greatest("object_ts", "u_known", "r_known")).alias("order_known")))
    couriers = first_known(courier_lookup(read_raw(spark, source_dir, "courier_feed")), "courier_id", "c")
    recs = valid(delivery_records(read_raw(spark, source_dir, "delivery_feed")))
    recs = recs.join(ready, "order_id").join(couriers.withColumnRenamed("c", "courier_id"), "courier_id")
    closes = F.add_months(month_start("delivery_ts"), 1).cast("timestamp_ntz")
    complete = recs.where(F.col("rate").isNotNull() & F.col("sum").isNotNull() & F.col("tip_sum").isNotNull()
                          & F.col("address").isNotNull()
                          & (F.greatest("window_start", "order_known", "c_known") < closes))
    return first_per_key(complete.select("delivery_id", "delivery_ts", "courier_id", "rate", "sum", "tip_sum",
                                         "fetched_at", "window_start", "page_offset"), ["delivery_id"], list(FETCH_ORDER))


def close_month(spark: SparkSession, fact: str, ledger: str, month: date, names: DataFrame) -> None:
    """Compute one month's ledger from its stored deliveries and replace that month's rows only."""
    rows = spark.read.parquet(fact).where((F.col(PERIOD[0]) == month.year) & (F.col(PERIOD[1]) == month.month))
    sums = ledger_sums(price_deliveries(rows, tariff(spark)), ["courier_id", *PERIOD])
    out = ledger_measures(sums).join(names, "courier_id", "left")
    overwrite_partitions(out.select(*LEDGER_COLUMNS, *SUM_COLUMNS), ledger, PERIOD)


def monthly_settlement_close(spark: SparkSession, source_dir: str, start: date = FIRST_MONTH,
                             end: date = LAST_MONTH) -> DataFrame:
    """Store the deliveries that each month had when it closed, then close the months in order.

    What arrives after a month's end leaves its ledger as it was, but for the
    names of couriers renamed since.
    """
    folder = job_folder(spark, "settlement")
    fact, ledger = f"{folder}/deliveries", f"{folder}/ledger"
    after = ntz(datetime(next_month(end).year, next_month(end).month, 1))
    inside = (F.col("delivery_ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("delivery_ts") < after)
    overwrite_partitions(settlement_period(deliveries_by_close(spark, source_dir).where(inside)), fact, PERIOD)
    feed = read_raw(spark, source_dir, "courier_feed").where(F.col("fetched_at") < after)
    versions = feed_versions(feed, "courier_id", "courier_name").checkpoint()
    month = start
    while month <= end:
        known = versions.where(F.col("startdate") < F.lit(next_month(month)).cast("timestamp_ntz"))
        names = known.groupBy("courier_id").agg(F.max_by("courier_name", "startdate").alias("courier_name"))
        close_month(spark, fact, ledger, month, names)
        month = next_month(month)
    refresh_names(spark, ledger, current_versions(versions).select("courier_id", "courier_name"))
    return read_ledger(spark, ledger)


def reload_late_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that daily loads missed because a record, order or courier came late, added to the stored fact.

    Stored deliveries keep their values; running it again adds nothing.
    """
    folder = job_folder(spark, "late_deliveries")
    append(daily_load_fact(spark, source_dir), f"{folder}/deliveries")
    stored = spark.read.parquet(f"{folder}/deliveries")
    late = insert_if_absent(fact_deliveries(spark, source_dir), stored, ["delivery_id"])
    append(late.select(*FACT_COLUMNS), f"{folder}/added")
    added = spark.read.parquet(f"{folder}/added")
    append(added, f"{folder}/deliveries")
    return added
