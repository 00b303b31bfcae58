"""The order and delivery facts, resolved to the versions valid at each event.

Lookups are as-of: the version of a key with the latest start at or before
the event, else the key's earliest version.  Records that cannot be resolved
or typed are quarantined with a reason instead of aborting the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.operators.dedup import first_per_key, last_per_key
from routehouse.operators.history import asof_join
from routehouse.operators.upserts import CurrentRows
from routehouse.plans.histories import courier_lookup, restaurant_lookup, user_lookup
from routehouse.plans.staging import staged_orders
from routehouse.session import job_folder
from routehouse.sinks import append, overwrite
from routehouse.sources.raw import read_raw
from routehouse.sources.records import delivery_records, valid

FACT_COLUMNS = ("delivery_id", "delivery_ts", "order_key", "courier_id", "courier_version_start",
                "address", "rate", "sum", "tip_sum")
ORDER_FACT_COLUMNS = ("order_key", "order_status", "user_id", "user_version_start",
                      "restaurant_id", "restaurant_version_start", "ts")
# Fetch order of delivery records; ties broken by the smaller tip, then rate.
FETCH_ORDER = ("fetched_at", "window_start", "page_offset", "tip_sum", "rate")


def resolved_order_rows(staged: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Staged order rows with user and restaurant versions and a quarantine reason."""
    rows = staged.select(F.col("object_id").alias("order_key"), F.col("object_ts").alias("ts"),
                         F.col("first_status").alias("order_status"), "user_id", "restaurant_id")
    rows = asof_join(rows, "user_id", "ts", users, "user_id", [("startdate", "user_version_start")])
    rows = asof_join(rows, "restaurant_id", "ts", restaurants, "restaurant_id",
                     [("startdate", "restaurant_version_start")])
    reason = (F.when(F.col("order_status").isNull(), F.lit("empty_statuses"))
              .when(F.col("user_id").isNull(), F.lit("missing_user"))
              .when(F.col("restaurant_id").isNull(), F.lit("missing_restaurant"))
              .when(F.col("user_version_start").isNull(), F.lit("unknown_user"))
              .when(F.col("restaurant_version_start").isNull(), F.lit("unknown_restaurant")))
    return rows.withColumn("reason", reason)


def order_fact(resolved: DataFrame) -> DataFrame:
    """One row per (order, status, user version, restaurant version) at its earliest time."""
    return (resolved.where(F.col("reason").isNull())
            .groupBy("order_key", "order_status", "user_id", "user_version_start",
                     "restaurant_id", "restaurant_version_start")
            .agg(F.min("ts").alias("ts"))
            .select(*ORDER_FACT_COLUMNS))


def checked_deliveries(records: DataFrame, order_keys: DataFrame, couriers: DataFrame) -> DataFrame:
    """Valid delivery records with the courier version and the first failing check."""
    keys = order_keys.select(F.col("order_key").alias("_ok")).distinct()
    recs = valid(records).join(keys, F.col("order_id") == F.col("_ok"), "left")
    recs = asof_join(recs, "courier_id", "delivery_ts", couriers, "courier_id",
                     [("startdate", "courier_version_start")])
    reason = (F.when(F.col("rate").isNull(), F.lit("bad_rate"))
              .when(F.col("sum").isNull() | F.col("tip_sum").isNull(), F.lit("bad_money"))
              .when(F.col("address").isNull(), F.lit("null_address"))
              .when(F.col("_ok").isNull(), F.lit("unknown_order"))
              .when(F.col("courier_version_start").isNull(), F.lit("unknown_courier")))
    return recs.withColumn("check", reason).withColumn("order_key", F.col("_ok")).drop("_ok")


def _with_position(extra: tuple) -> list[str]:
    """Fact columns, extra columns and the record's fetch position, each once."""
    return list(dict.fromkeys([*FACT_COLUMNS, *extra, "fetched_at", "window_start", "page_offset"]))


def first_passing(checked: DataFrame, extra: tuple = ()) -> DataFrame:
    """The delivery fact: each delivery from its first passing record; later ones ignored.

    ``extra`` names further columns of the chosen record to keep.
    """
    passing = checked.where(F.col("check").isNull()).select(*_with_position(extra))
    return first_per_key(passing, ["delivery_id"], list(FETCH_ORDER)).select(*FACT_COLUMNS, *extra)


def last_passing(checked: DataFrame, extra: tuple = ()) -> DataFrame:
    """Deliveries with corrections applied: each from its last passing record."""
    passing = checked.where(F.col("check").isNull()).select(*_with_position(extra))
    return last_per_key(passing, ["delivery_id"], list(FETCH_ORDER)).select(*FACT_COLUMNS, *extra)


@dataclass
class Inputs:
    """The raw tables the facts read, parsed once."""

    deliveries: DataFrame
    orders: DataFrame
    users: DataFrame
    restaurants: DataFrame
    couriers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "Inputs":
        return cls(
            deliveries=delivery_records(read_raw(spark, source_dir, "delivery_feed")),
            orders=read_raw(spark, source_dir, "order_docs"),
            users=read_raw(spark, source_dir, "user_docs"),
            restaurants=read_raw(spark, source_dir, "restaurant_feed"),
            couriers=read_raw(spark, source_dir, "courier_feed"),
        )

    def order_rows(self) -> DataFrame:
        return resolved_order_rows(staged_orders(self.orders), user_lookup(self.users),
                                   restaurant_lookup(self.restaurants))

    def order_fact(self) -> DataFrame:
        return order_fact(self.order_rows())

    def checked(self) -> DataFrame:
        return checked_deliveries(self.deliveries, self.order_fact(), courier_lookup(self.couriers))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact over all staged order versions."""
    return Inputs.load(spark, source_dir).order_fact()


def fact_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery fact: first passing record per delivery; later corrections ignored."""
    return first_passing(Inputs.load(spark, source_dir).checked())


POSITION = ("fetched_at", "window_start", "page_offset")


def merge_corrections(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Upsert a batch of passing delivery records into the corrected table.

    For each delivery the record latest in fetch order wins (ties: greater tip,
    then greater rate), so a changed row is updated, a new one inserted, and a
    batch merged twice changes nothing.
    """
    columns = list(dict.fromkeys([*FACT_COLUMNS, *POSITION]))
    CurrentRows(spark, table, ["delivery_id"], FETCH_ORDER).merge(batch.select(*columns))


def fact_deliveries_corrected(spark: SparkSession, source_dir: str, windows_per_batch: int = 31) -> DataFrame:
    """Deliveries where later corrections of tip or rating replace earlier values.

    Passing records are merged into the table window by window, in window
    order, ``windows_per_batch`` consecutive windows per merge; failing records
    go to a quarantine table.
    """
    checked = Inputs.load(spark, source_dir).checked().checkpoint()
    folder = job_folder(spark, "deliveries_corrected")
    append(checked.where(F.col("check").isNotNull()).select("delivery_id", "delivery_ts", "fetched_at",
                                                           "window_start", "page_offset", F.col("check").alias("reason")),
           f"{folder}/quarantine")
    passing = checked.where(F.col("check").isNull())
    days = sorted(r[0] for r in passing.select(F.to_date("window_start")).distinct().collect())
    for i in range(0, len(days), windows_per_batch):
        lo, hi = days[i], days[min(i + windows_per_batch, len(days)) - 1]
        merge_corrections(spark, f"{folder}/deliveries",
                          passing.where(F.to_date("window_start").between(F.lit(lo), F.lit(hi))))
    return spark.read.parquet(f"{folder}/deliveries").select(*FACT_COLUMNS)


def delivery_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery records that cannot enter the fact, counted per (delivery_id, first reason).

    The counts are written to a quarantine table and returned from it.
    """
    checked = Inputs.load(spark, source_dir).checked()
    rejects = (checked.where(F.col("check").isNotNull())
               .groupBy("delivery_id", F.col("check").alias("reason"))
               .agg(F.count(F.lit(1)).alias("records")))
    path = f"{job_folder(spark, 'delivery_rejects')}/quarantine"
    overwrite(rejects, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, raw tables as views) for the delivery fact.  An order enters the order fact when
# it has a first status and its user and restaurant each have a named version (the as-of lookup then always
# resolves); couriers resolve as of the delivery time, else to their earliest version.
DELIVERY_CTES = """
WITH user_keys AS (
  SELECT DISTINCT doc->'$._id'->>'$."$oid"' AS k FROM user_docs
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR'
    AND json_type(doc, '$.name') = 'VARCHAR' AND json_type(doc, '$.login') = 'VARCHAR'
    AND (json_type(doc->'$.update_ts', '$."$date"') IN ('UBIGINT', 'BIGINT')
         OR (json_type(doc->'$.update_ts', '$."$date"') = 'VARCHAR'
             AND TRY_CAST(replace(doc->'$.update_ts'->>'$."$date"', 'Z', '') AS TIMESTAMP) IS NOT NULL))),
restaurant_keys AS (
  SELECT DISTINCT record->>'$._id' AS k FROM restaurant_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$._id') = 'VARCHAR'
    AND json_type(record, '$.name') = 'VARCHAR'),
order_keys AS (
  SELECT DISTINCT doc->'$._id'->>'$."$oid"' AS k FROM order_docs
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR'
    AND (json_type(doc->'$.update_ts', '$."$date"') IN ('UBIGINT', 'BIGINT')
         OR (json_type(doc->'$.update_ts', '$."$date"') = 'VARCHAR'
             AND TRY_CAST(replace(doc->'$.update_ts'->>'$."$date"', 'Z', '') AS TIMESTAMP) IS NOT NULL))
    AND json_type(doc, '$.statuses[0].status') = 'VARCHAR'
    AND json_type(doc->'$.user.id', '$."$oid"') = 'VARCHAR'
    AND json_type(doc->'$.restaurant.id', '$."$oid"') = 'VARCHAR'
    AND (doc->'$.user.id'->>'$."$oid"') IN (SELECT k FROM user_keys)
    AND (doc->'$.restaurant.id'->>'$."$oid"') IN (SELECT k FROM restaurant_keys)),
courier_recs AS (
  SELECT record->>'$._id' AS courier_id, record->>'$.name' AS courier_name, fetched_at, page_offset
  FROM courier_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$._id') = 'VARCHAR'
    AND json_type(record, '$.name') = 'VARCHAR'),
courier_versions AS (
  SELECT courier_id, fetched_at AS startdate FROM (
    SELECT *, lag(courier_name) OVER (PARTITION BY courier_id ORDER BY fetched_at, page_offset, courier_name) AS prev
    FROM courier_recs) WHERE prev IS NULL OR prev <> courier_name),
first_versions AS (SELECT courier_id, min(startdate) AS first_start FROM courier_versions GROUP BY courier_id),
recs AS (
  SELECT window_start, fetched_at, page_offset, record->>'$.delivery_id' AS delivery_id,
         TRY_CAST(record->>'$.delivery_ts' AS TIMESTAMP) AS delivery_ts,
         CASE WHEN json_type(record, '$.order_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN record->>'$.order_id' END AS order_id,
         CASE WHEN json_type(record, '$.courier_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN record->>'$.courier_id' END AS courier_id,
         CASE WHEN json_type(record, '$.address') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN record->>'$.address' END AS address,
         CASE WHEN json_type(record, '$.rate') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
               AND regexp_full_match(trim(record->>'$.rate'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(record->>'$.rate') AS INTEGER) END AS rate,
         CASE WHEN json_type(record, '$.sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
              THEN round(TRY_CAST(trim(record->>'$.sum') AS DECIMAL(38,18)), 2) END AS sum_exact,
         CASE WHEN json_type(record, '$.tip_sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
              THEN round(TRY_CAST(trim(record->>'$.tip_sum') AS DECIMAL(38,18)), 2) END AS tip_exact
  FROM delivery_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$.delivery_id') = 'VARCHAR'
    AND json_type(record, '$.delivery_ts') = 'VARCHAR'),
typed AS (
  SELECT *, CASE WHEN abs(sum_exact) < 1000000000000 THEN CAST(sum_exact AS DECIMAL(14,2)) END AS sum,
            CASE WHEN abs(tip_exact) < 1000000000000 THEN CAST(tip_exact AS DECIMAL(14,2)) END AS tip_sum
  FROM recs WHERE delivery_ts IS NOT NULL)"""

PASSING_DELIVERIES_CTES = DELIVERY_CTES + """,
passing AS (
  SELECT t.* FROM typed t
  WHERE t.rate IS NOT NULL AND t.sum IS NOT NULL AND t.tip_sum IS NOT NULL AND t.address IS NOT NULL
    AND t.order_id IN (SELECT k FROM order_keys) AND t.courier_id IN (SELECT courier_id FROM first_versions))"""

FACT_DELIVERIES_SQL = PASSING_DELIVERIES_CTES + """,
resolved AS (
  SELECT p.*, coalesce(v.startdate, f.first_start) AS courier_version_start
  FROM passing p
  ASOF LEFT JOIN courier_versions v ON p.courier_id = v.courier_id AND p.delivery_ts >= v.startdate
  LEFT JOIN first_versions f ON f.courier_id = p.courier_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_id
                               ORDER BY fetched_at, window_start, page_offset, tip_sum, rate) AS rn
  FROM resolved)
SELECT delivery_id, delivery_ts, order_id AS order_key, courier_id, courier_version_start, address, rate, sum, tip_sum
FROM ranked WHERE rn = 1
"""

# Reference SQL (DuckDB): valid delivery records that cannot enter the fact, by first failing check.
DELIVERY_REJECTS_SQL = DELIVERY_CTES + """,
reasons AS (
  SELECT delivery_id,
         CASE WHEN rate IS NULL THEN 'bad_rate'
              WHEN sum IS NULL OR tip_sum IS NULL THEN 'bad_money'
              WHEN address IS NULL THEN 'null_address'
              WHEN order_id IS NULL OR order_id NOT IN (SELECT k FROM order_keys) THEN 'unknown_order'
              WHEN courier_id IS NULL OR courier_id NOT IN (SELECT courier_id FROM first_versions)
                   THEN 'unknown_courier' END AS reason
  FROM typed)
SELECT delivery_id, reason, count(*) AS records FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
"""
