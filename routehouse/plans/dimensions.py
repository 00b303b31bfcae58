"""Dimension tables and the change logs and checks built on the histories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehouse.functions.text import squash
from routehouse.functions.timeparts import ntz, open_end, time_of_day
from routehouse.operators.checks import range_violations
from routehouse.operators.dedup import last_per_key
from routehouse.operators.keys import assign_ids
from routehouse.plans.histories import (courier_history, feed_versions, restaurant_history, user_history,
                                        user_versions)
from routehouse.sources.raw import read_raw
from routehouse.sources.records import delivery_records, order_documents, user_documents, valid

# Calendar rules of the time dimension: rule name, lowest allowed, highest allowed (inclusive).
TIME_RULES = (("year", 2022, 2499), ("month", 1, 12), ("day", 1, 31))


def time_rules():
    """The range rules as (name, condition) pairs; checked in this order."""
    return [(name, F.col(name).between(lo, hi)) for name, lo, hi in TIME_RULES]
FLAT_USER_CUTOFF = datetime(2024, 1, 1)


def dim_couriers_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier name versions with start and end times."""
    return courier_history(spark, source_dir)


def dim_restaurants_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant name versions with start and end times."""
    return restaurant_history(spark, source_dir)


def dim_users_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """User name and login versions valid from each document's update time."""
    return user_history(spark, source_dir)


def dim_users_flat(spark: SparkSession, source_dir: str, cutoff: datetime = FLAT_USER_CUTOFF) -> DataFrame:
    """Unversioned users from the latest document of each before the cut-off."""
    docs = (valid(user_documents(read_raw(spark, source_dir, "user_docs")))
            .where(F.col("update_ts") < ntz(cutoff))
            .select("object_id", "update_ts", "name", "login"))
    latest = last_per_key(docs, ["object_id"], ["update_ts", "name"])
    return latest.select(F.col("object_id").alias("user_id"), F.col("name").alias("user_name"),
                         F.col("login").alias("user_login"))


def address_values(records: DataFrame) -> DataFrame:
    """Distinct address texts of valid delivery records, with when each was first fetched."""
    return (valid(records).where(F.col("address").isNotNull())
            .groupBy("address").agg(F.min("window_start").alias("_first_window")))


def dim_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct delivery address text, numbered in order of first arrival."""
    values = address_values(delivery_records(read_raw(spark, source_dir, "delivery_feed")))
    return assign_ids(values, ["_first_window", "address"]).select("id", "address")


def event_instants(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct delivery and order-update instants, with their calendar parts."""
    ts = (valid(deliveries).select(F.col("delivery_ts").alias("ts"))
          .unionByName(valid(orders).select(F.col("update_ts").alias("ts")))
          .where(F.col("ts").isNotNull()).distinct())
    return ts.select("ts", F.year("ts").cast("smallint").alias("year"),
                     F.month("ts").cast("smallint").alias("month"),
                     F.dayofmonth("ts").cast("smallint").alias("day"),
                     time_of_day(F.col("ts")).alias("time"), F.to_date("ts").alias("date"))


def _instants(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_instants(delivery_records(read_raw(spark, source_dir, "delivery_feed")),
                          order_documents(read_raw(spark, source_dir, "order_docs")))


def dim_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension: instants meeting the range rules, with lasting ids."""
    instants = _instants(spark, source_dir)
    ok = instants
    for _, rule in time_rules():
        ok = ok.where(rule)
    return assign_ids(ok, ["ts"]).select("id", "ts", "year", "month", "day", "time", "date")


def check_timestamp_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instants whose calendar parts break the time dimension's rules, with the first rule broken."""
    return range_violations(_instants(spark, source_dir), time_rules()).select("ts", "rule")


def courier_rename_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive courier name versions, each change marked rename or cosmetic."""
    versions = feed_versions(read_raw(spark, source_dir, "courier_feed"), "courier_id", "courier_name")
    w = Window.partitionBy("courier_id").orderBy("startdate")
    pairs = (versions.withColumn("old_name", F.lag("courier_name").over(w))
             .withColumn("_has_prev", F.row_number().over(w) > 1).where("_has_prev"))
    kind = F.when(squash(F.col("old_name")) == squash(F.col("courier_name")), F.lit("cosmetic")).otherwise("rename")
    return pairs.select("courier_id", F.col("startdate").alias("changed_at"), "old_name",
                        F.col("courier_name").alias("new_name"), kind.alias("kind"))


def user_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive user versions: what changed, and whether the new state repeats an earlier one."""
    versions = user_versions(read_raw(spark, source_dir, "user_docs"))
    w = Window.partitionBy("user_id").orderBy("startdate")
    pairs = (versions.withColumn("old_name", F.lag("user_name").over(w))
             .withColumn("old_login", F.lag("login").over(w))
             .withColumn("_seq", F.row_number().over(w)))
    # A version reverts when the same (name, login) already started earlier for the user.
    first_seen = (versions.groupBy("user_id", "user_name", "login")
                  .agg(F.min("startdate").alias("_first_start")))
    pairs = pairs.join(first_seen, ["user_id", "user_name", "login"]).where(F.col("_seq") > 1)
    return pairs.select("user_id", F.col("startdate").alias("changed_at"), "old_name",
                        F.col("user_name").alias("new_name"), "old_login", F.col("login").alias("new_login"),
                        (~F.col("old_name").eqNullSafe(F.col("user_name"))).alias("name_changed"),
                        (~F.col("old_login").eqNullSafe(F.col("login"))).alias("login_changed"),
                        (F.col("_first_start") < F.col("startdate")).alias("reverted"))


def overlap_problems(versions: DataFrame, dimension: str, key: str) -> DataFrame:
    """Keys whose versions overlap, leave gaps, or have other than one open version."""
    w = Window.partitionBy(key).orderBy("startdate", "enddate")
    seq = versions.withColumn("_next_start", F.lead("startdate").over(w))
    edge = (seq.where(F.col("_next_start").isNotNull())
            .select(F.col(key).alias("business_id"),
                    F.when(F.col("enddate") > F.col("_next_start"), F.lit("overlap"))
                    .when(F.col("enddate") < F.col("_next_start"), F.lit("gap")).alias("problem"))
            .where(F.col("problem").isNotNull()))
    opens = (versions.groupBy(F.col(key).alias("business_id"))
             .agg(F.count_if(F.col("enddate") == open_end()).alias("_open"))
             .select("business_id", F.when(F.col("_open") == 0, F.lit("no_open"))
                     .when(F.col("_open") > 1, F.lit("many_open")).alias("problem"))
             .where(F.col("problem").isNotNull()))
    return edge.unionByName(opens).distinct().select(F.lit(dimension).alias("dimension"), "business_id", "problem")


def version_overlap_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlaps, gaps and open-version counts of the three histories; empty when correct."""
    couriers = feed_versions(read_raw(spark, source_dir, "courier_feed"), "courier_id", "courier_name")
    restaurants = feed_versions(read_raw(spark, source_dir, "restaurant_feed"), "restaurant_id",
                                "restaurant_name")
    users = user_versions(read_raw(spark, source_dir, "user_docs"))
    return (overlap_problems(couriers, "couriers", "courier_id")
            .unionByName(overlap_problems(restaurants, "restaurants", "restaurant_id"))
            .unionByName(overlap_problems(users, "users", "user_id")))



# Reference SQL (DuckDB, raw tables as views): each user's latest document before 2024-01-01.
USERS_FLAT_SQL = """
WITH docs AS (
  SELECT doc->'$._id'->>'$."$oid"' AS user_id,
         CASE WHEN json_type(doc, '$._id') = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR'
              THEN 1 END AS has_id,
         CASE json_type(doc->'$.update_ts', '$."$date"')
              WHEN 'VARCHAR' THEN TRY_CAST(replace(doc->'$.update_ts'->>'$."$date"', 'Z', '') AS TIMESTAMP)
              WHEN 'UBIGINT' THEN make_timestamp(CAST(doc->'$.update_ts'->>'$."$date"' AS BIGINT) * 1000)
              WHEN 'BIGINT' THEN make_timestamp(CAST(doc->'$.update_ts'->>'$."$date"' AS BIGINT) * 1000)
         END AS update_ts,
         CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc->>'$.name' END AS user_name,
         CASE WHEN json_type(doc, '$.login') = 'VARCHAR' THEN doc->>'$.login' END AS user_login
  FROM user_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
ok AS (SELECT * FROM docs WHERE has_id = 1 AND update_ts IS NOT NULL AND update_ts < TIMESTAMP '2024-01-01'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY update_ts DESC, user_name DESC NULLS LAST) AS rn
  FROM ok)
SELECT user_id, user_name, user_login FROM ranked WHERE rn = 1
"""


# Reference SQL (DuckDB, raw tables as views): consecutive courier name versions, rename or cosmetic.
COURIER_RENAME_LOG_SQL = """
WITH recs AS (
  SELECT record->>'$._id' AS courier_id, record->>'$.name' AS courier_name, fetched_at, page_offset
  FROM courier_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$._id') = 'VARCHAR'
    AND json_type(record, '$.name') = 'VARCHAR'),
starts AS (
  SELECT * FROM (SELECT *, lag(courier_name) OVER (PARTITION BY courier_id
                                                    ORDER BY fetched_at, page_offset, courier_name) AS prev
                 FROM recs) WHERE prev IS NULL OR prev <> courier_name),
pairs AS (
  SELECT courier_id, fetched_at AS changed_at, courier_name AS new_name,
         lag(courier_name) OVER (PARTITION BY courier_id ORDER BY fetched_at, page_offset, courier_name) AS old_name
  FROM starts)
SELECT courier_id, changed_at, old_name, new_name,
       CASE WHEN lower(trim(regexp_replace(old_name, '\\s+', ' ', 'g')))
               = lower(trim(regexp_replace(new_name, '\\s+', ' ', 'g'))) THEN 'cosmetic' ELSE 'rename' END AS kind
FROM pairs WHERE old_name IS NOT NULL
"""

# Reference SQL (DuckDB, raw tables as views): changes between consecutive user versions.
USER_CHANGE_LOG_SQL = """
WITH docs AS (
  SELECT doc->'$._id'->>'$."$oid"' AS user_id, doc->>'$.name' AS user_name, doc->>'$.login' AS login,
         CASE json_type(doc->'$.update_ts', '$."$date"')
              WHEN 'VARCHAR' THEN TRY_CAST(replace(doc->'$.update_ts'->>'$."$date"', 'Z', '') AS TIMESTAMP)
              WHEN 'UBIGINT' THEN make_timestamp(CAST(doc->'$.update_ts'->>'$."$date"' AS BIGINT) * 1000)
              WHEN 'BIGINT' THEN make_timestamp(CAST(doc->'$.update_ts'->>'$."$date"' AS BIGINT) * 1000) END AS ts
  FROM user_docs
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR'
    AND json_type(doc, '$.name') = 'VARCHAR' AND json_type(doc, '$.login') = 'VARCHAR'),
ok AS (SELECT * FROM docs WHERE ts IS NOT NULL),
starts AS (
  SELECT * FROM (SELECT *, lag(user_name) OVER w AS prev_name, lag(login) OVER w AS prev_login,
                        row_number() OVER w AS rn
                 FROM ok WINDOW w AS (PARTITION BY user_id ORDER BY ts, user_name, login))
  WHERE rn = 1 OR prev_name <> user_name OR prev_login <> login),
pairs AS (
  SELECT user_id, ts AS changed_at, user_name AS new_name, login AS new_login,
         lag(user_name) OVER w AS old_name, lag(login) OVER w AS old_login,
         row_number() OVER w AS seq
  FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY ts, user_name, login)),
first_seen AS (SELECT user_id, new_name, new_login, min(changed_at) AS first_start FROM pairs GROUP BY ALL)
SELECT p.user_id, p.changed_at, p.old_name, p.new_name, p.old_login, p.new_login,
       p.old_name <> p.new_name AS name_changed, p.old_login <> p.new_login AS login_changed,
       f.first_start < p.changed_at AS reverted
FROM pairs p JOIN first_seen f USING (user_id, new_name, new_login)
WHERE p.seq > 1
"""


# Reference SQL (DuckDB, raw tables as views): instants breaking the time dimension's range rules.
TIMESTAMP_RANGES_SQL = """
WITH instants AS (
  SELECT TRY_CAST(record->>'$.delivery_ts' AS TIMESTAMP) AS ts FROM delivery_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$.delivery_id') = 'VARCHAR'
    AND json_type(record, '$.delivery_ts') = 'VARCHAR'
  UNION
  SELECT CASE json_type(doc->'$.update_ts', '$."$date"')
              WHEN 'VARCHAR' THEN TRY_CAST(replace(doc->'$.update_ts'->>'$."$date"', 'Z', '') AS TIMESTAMP)
              WHEN 'UBIGINT' THEN make_timestamp(CAST(doc->'$.update_ts'->>'$."$date"' AS BIGINT) * 1000)
              WHEN 'BIGINT' THEN make_timestamp(CAST(doc->'$.update_ts'->>'$."$date"' AS BIGINT) * 1000) END
  FROM order_docs
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR')
SELECT ts, CASE WHEN year(ts) NOT BETWEEN 2022 AND 2499 THEN 'year'
                WHEN month(ts) NOT BETWEEN 1 AND 12 THEN 'month'
                WHEN day(ts) NOT BETWEEN 1 AND 31 THEN 'day' END AS rule
FROM instants
WHERE ts IS NOT NULL AND (year(ts) NOT BETWEEN 2022 AND 2499 OR month(ts) NOT BETWEEN 1 AND 12
                          OR day(ts) NOT BETWEEN 1 AND 31)
"""
