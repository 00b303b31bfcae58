"""Courier, restaurant and user histories built from the raw feeds.

Couriers and restaurants come from the REST snapshots; a version starts at the
fetch that first shows a name.  Users come from the order system's documents;
a version starts at the document's update time.  Histories are
dimension-sized (one row per snapshot or document of a key), so the per-key
windows here never see fact-sized groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.operators.history import current_versions, versions_from_runs, with_validity
from routehouse.operators.keys import assign_ids
from routehouse.sources.raw import read_raw
from routehouse.sources.records import feed_records, user_documents, valid


def named_feed_records(feed: DataFrame) -> DataFrame:
    """Valid snapshot records that carry a string name."""
    return valid(feed_records(feed)).where(F.col("name").isNotNull())


def feed_versions(feed: DataFrame, key: str, name: str) -> DataFrame:
    """Name versions of a REST snapshot feed: ``key, name, startdate, enddate``."""
    recs = named_feed_records(feed).select(
        F.col("object_id").alias(key), F.col("name").alias(name), "fetched_at", "page_offset")
    return versions_from_runs(recs, key, [name], "fetched_at", ["fetched_at", "page_offset", name])


def user_versions(docs: DataFrame) -> DataFrame:
    """User versions: ``user_id, user_name, login, startdate, enddate``."""
    recs = (valid(user_documents(docs))
            .where(F.col("name").isNotNull() & F.col("login").isNotNull())
            .select(F.col("object_id").alias("user_id"), F.col("name").alias("user_name"),
                    "login", "update_ts"))
    return versions_from_runs(recs, "user_id", ["user_name", "login"], "update_ts",
                              ["update_ts", "user_name", "login"])


def _with_ids(versions: DataFrame, key: str) -> DataFrame:
    cols = [c for c in versions.columns]
    return assign_ids(versions, [key, "startdate"]).select("id", *cols)


def courier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier name history with lasting ids."""
    versions = feed_versions(read_raw(spark, source_dir, "courier_feed"), "courier_id", "courier_name")
    return _with_ids(versions, "courier_id")


def restaurant_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant name history with lasting ids."""
    versions = feed_versions(read_raw(spark, source_dir, "restaurant_feed"), "restaurant_id", "restaurant_name")
    return _with_ids(versions, "restaurant_id")


def user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """User name and login history with lasting ids."""
    return _with_ids(user_versions(read_raw(spark, source_dir, "user_docs")), "user_id")


def current_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each courier's open version: its current name and when it began."""
    versions = feed_versions(read_raw(spark, source_dir, "courier_feed"), "courier_id", "courier_name")
    return current_versions(versions).select("courier_id", "courier_name", "startdate")


def courier_lookup(feed: DataFrame) -> DataFrame:
    """Courier versions with as-of validity bounds, for resolving facts."""
    return with_validity(feed_versions(feed, "courier_id", "courier_name"), "courier_id")


def restaurant_lookup(feed: DataFrame) -> DataFrame:
    return with_validity(feed_versions(feed, "restaurant_id", "restaurant_name"), "restaurant_id")


def user_lookup(docs: DataFrame) -> DataFrame:
    return with_validity(user_versions(docs), "user_id")


# Reference SQL (DuckDB, raw tables as views): each courier's open version.
CURRENT_COURIERS_SQL = """
WITH recs AS (
  SELECT record->>'$._id' AS courier_id, record->>'$.name' AS courier_name, fetched_at, page_offset
  FROM courier_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT'
    AND json_type(record, '$._id') = 'VARCHAR' AND json_type(record, '$.name') = 'VARCHAR'),
seq AS (
  SELECT *, lag(courier_name) OVER (PARTITION BY courier_id ORDER BY fetched_at, page_offset, courier_name) AS prev
  FROM recs),
starts AS (SELECT * FROM seq WHERE prev IS NULL OR prev <> courier_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY courier_id
                               ORDER BY fetched_at DESC, page_offset DESC, courier_name DESC) AS rn
  FROM starts)
SELECT courier_id, courier_name, fetched_at AS startdate FROM ranked WHERE rn = 1
"""
