"""The legacy order fact, for checking a migrated warehouse against the old one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.plans.reports import sql_date
from routehouse.plans.staging import staged_orders
from routehouse.session import job_folder
from routehouse.sinks import append
from routehouse.sources.raw import read_raw
from routehouse.sources.records import feed_records, user_documents, valid


def known_versions(records: DataFrame, key: str, attrs: list[str], ts: str) -> DataFrame:
    """Each distinct value of a key's attributes with the day it first appeared; null values make no version."""
    for name in attrs:
        records = records.where(F.col(name).isNotNull())
    return records.groupBy(key, *attrs).agg(F.to_date(F.min(ts)).alias("known_from"))


def orders_per_known_version(staged: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Every staged order row with every version of its user and restaurant known by its day, and a reject reason.

    The repetition is the legacy fact's own: an order meets old names as well
    as the current one.
    """
    rows = (staged.where(F.col("first_status").isNotNull())
            .groupBy(F.col("object_id").alias("order_key"), F.col("first_status").alias("order_status"), "user_id",
                     "restaurant_id", F.to_date("object_ts").alias("day")).agg(F.min("object_ts").alias("ts")))
    rows = rows.unionByName(staged.where(F.col("first_status").isNull()).select(
        F.col("object_id").alias("order_key"), F.col("first_status").alias("order_status"), "user_id", "restaurant_id",
        F.to_date("object_ts").alias("day"), F.col("object_ts").alias("ts")))
    for versions, key in ((users, "user_id"), (restaurants, "restaurant_id")):
        versions = versions.withColumnRenamed(key, "_key")
        rows = (rows.join(versions, (F.col(key) == F.col("_key")) & (F.col("known_from") <= F.col("day")), "left")
                .drop("_key", "known_from"))
    return rows.withColumn("reason", F.when(F.col("order_status").isNull(), "empty_statuses")
                           .when(F.col("user_name").isNull(), "unknown_user")
                           .when(F.col("restaurant_name").isNull(), "unknown_restaurant"))


def fact_orders_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy order fact: an order once per version of its user and restaurant known by then.

    Orders without a status or a known version go to a quarantine table.
    """
    users = valid(user_documents(read_raw(spark, source_dir, "user_docs"))).select(
        F.col("object_id").alias("user_id"), F.col("name").alias("user_name"), "login", "update_ts")
    restaurants = valid(feed_records(read_raw(spark, source_dir, "restaurant_feed"))).select(
        F.col("object_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"), "fetched_at")
    rows = orders_per_known_version(staged_orders(read_raw(spark, source_dir, "order_docs")),
                                    known_versions(users, "user_id", ["user_name", "login"], "update_ts"),
                                    known_versions(restaurants, "restaurant_id", ["restaurant_name"], "fetched_at")).checkpoint()
    append(rows.where(F.col("reason").isNotNull()).select("order_key", "ts", "reason").distinct(),
           f"{job_folder(spark, 'orders_all_versions')}/quarantine")
    return (rows.where(F.col("reason").isNull())
            .groupBy("order_key", "order_status", "user_id", "user_name", "login", "restaurant_id", "restaurant_name")
            .agg(F.min("ts").alias("ts")))


# Reference SQL (DuckDB, raw tables as views).
ORDERS_ALL_VERSIONS_SQL = f"""
WITH users AS (
  SELECT user_id, user_name, login, CAST(min(ts) AS DATE) AS known_from FROM (
    SELECT doc->'$._id'->>'$."$oid"' AS user_id, doc->>'$.name' AS user_name, doc->>'$.login' AS login,
           {sql_date('doc', '$.update_ts')} AS ts
    FROM user_docs
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR'
      AND json_type(doc, '$.name') = 'VARCHAR' AND json_type(doc, '$.login') = 'VARCHAR')
  WHERE ts IS NOT NULL GROUP BY ALL),
restaurants AS (
  SELECT record->>'$._id' AS restaurant_id, record->>'$.name' AS restaurant_name,
         CAST(min(fetched_at) AS DATE) AS known_from
  FROM restaurant_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$._id') = 'VARCHAR'
    AND json_type(record, '$.name') = 'VARCHAR' GROUP BY ALL),
orders AS (
  SELECT doc->'$._id'->>'$."$oid"' AS order_key, {sql_date('doc', '$.update_ts')} AS ts,
         doc->>'$.statuses[0].status' AS order_status, doc->'$.user.id'->>'$."$oid"' AS user_id,
         doc->'$.restaurant.id'->>'$."$oid"' AS restaurant_id
  FROM order_docs
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR'
    AND json_type(doc, '$.statuses[0].status') = 'VARCHAR')
SELECT order_key, order_status, o.user_id, user_name, login, o.restaurant_id, restaurant_name, min(ts) AS ts
FROM orders o JOIN users u ON u.user_id = o.user_id AND u.known_from <= CAST(ts AS DATE)
JOIN restaurants r ON r.restaurant_id = o.restaurant_id AND r.known_from <= CAST(ts AS DATE)
GROUP BY ALL
"""
