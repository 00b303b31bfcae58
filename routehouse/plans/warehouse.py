"""The warehouse: raw (stg), detail (dds) and mart (cdm) layers, loaded by day or by range.

One routine, ``load_range``, stages the five feeds for a time range, maintains
the address, time and three history dimensions, loads the order and delivery
facts whose staged time falls in the range, then the ledger of its months.  A daily load is
``load_range(day, day)``; a backfill is one pass over a whole range.

Tables are partitioned by the month in which a row's business key was made
(``id_month``) and by the month of its event (``event_month``).  A load reads
stored rows only in the partitions that its batch belongs to: those of its keys
when it looks for what is stored already, those of its days when it picks what
to load.  So a day costs about the same however long the history is.

Every write is safe to repeat: appends first look up the stored keys, and the
partitions of a history that a load touches are rebuilt, with ids from a
registry that only grows.  A load stopped after any write and started again
therefore reaches the same tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions import jsonpaths as J
from routehouse.functions.timeparts import month_start, ntz, time_of_day
from routehouse.operators.checks import duplicate_keys, require_empty, written_if_filled
from routehouse.operators.dedup import absent_rows, change_rows, first_per_key, insert_if_absent, last_per_key
from routehouse.operators.history import asof_join, close_versions, current_versions, versions_from_runs, with_validity
from routehouse.operators.keys import assign_ids, id_month
from routehouse.operators.updates import update_from
from routehouse.plans.dimensions import time_rules
from routehouse.plans.facts import FETCH_ORDER
from routehouse.plans.histories import courier_lookup, restaurant_lookup, user_lookup
from routehouse.plans.staging import staged_orders
from routehouse.plans.ledger import LEDGER_COLUMNS, monthly_ledger, price_deliveries, tariff
from routehouse.session import job_folder
from routehouse.sinks import append, current_path, exists, overwrite_partitions, read_current, replace_table, rewrite_partitions, written
from routehouse.sources.raw import read_raw
from routehouse.sources.records import delivery_records, feed_records, order_documents, user_documents, valid

FIRST_DAY = date(2022, 6, 25)
LAST_DAY = date(2023, 9, 30)

# Column comments of the courier ledger mart, as the warehouse documents them.
LEDGER_COMMENTS = {
    "courier_id": "courier, by the id that the delivery service gives",
    "courier_name": "name in the open version of the courier",
    "settlement_year": "year of the delivery time",
    "settlement_month": "month of the delivery time, from 1",
    "orders_count": "number of deliveries",
    "orders_total_sum": "sum of the order values",
    "rate_avg": "mean of the delivery ratings",
    "order_processing_fee": "a quarter of orders_total_sum",
    "courier_order_sum": "payouts of all deliveries, each by the band of its rating",
    "courier_tips_sum": "sum of the tips",
    "courier_reward_sum": "courier_order_sum and 95 percent of courier_tips_sum",
}

# Table layout: layer, name, Spark DDL columns.
TABLES = (
    ("stg", "api_couriers", "object_id string, object_ts timestamp_ntz, object_value string, payload_hash string, "
                            "page_offset int"),
    ("stg", "api_restaurants", "object_id string, object_ts timestamp_ntz, object_value string, payload_hash string, "
                               "page_offset int"),
    ("stg", "api_deliveries", "object_id string, object_ts timestamp_ntz, object_value string, payload_hash string, "
                              "fetched_at timestamp_ntz, window_start timestamp_ntz, page_offset int"),
    ("stg", "mongo_orders", "object_id string, object_ts timestamp_ntz, object_value string, payload_hash string"),
    ("stg", "mongo_users", "object_id string, object_ts timestamp_ntz, object_value string, payload_hash string"),
    ("stg", "quarantine", "source string, object_id string, object_ts timestamp_ntz, reason string, record string, "
                          "digest string"),
    ("stg", "withdrawals", "fetched_from timestamp_ntz, fetched_to timestamp_ntz, staged_removed bigint, staged_again bigint, "
                           "facts_removed bigint, facts_replaced bigint"),
    ("stg", "erased", "kind string, key string"),
    ("stg", "user_snapshot", "object_id string, update_ts timestamp_ntz, object_value string"),
    ("dds", "couriers_ratings_revenue", "id int, min_revenue decimal(14,2), min_rating decimal(14,2), "
                                        "max_rating decimal(14,2), percent_revenue decimal(14,2)"),
    ("dds", "dm_addresses", "id bigint, address string"),
    ("dds", "dm_timestamps", "id bigint, ts timestamp_ntz, year smallint, month smallint, day smallint, "
                             "time string, date date"),
    ("dds", "dm_couriers", "id bigint, courier_id string, courier_name string, startdate timestamp_ntz, "
                           "enddate timestamp_ntz"),
    ("dds", "dm_restaurants", "id bigint, restaurant_id string, restaurant_name string, startdate timestamp_ntz, "
                              "enddate timestamp_ntz"),
    ("dds", "dm_users", "id bigint, user_id string, user_name string, login string, startdate timestamp_ntz, "
                        "enddate timestamp_ntz"),
    ("dds", "dm_orders", "id bigint, order_key string, order_status string, user_id bigint, restaurant_id bigint, "
                         "timestamp_id bigint, user_key string, user_version_start timestamp_ntz, "
                         "restaurant_key string, restaurant_version_start timestamp_ntz, ts timestamp_ntz"),
    ("dds", "dm_deliveries", "id bigint, delivery_id string, ts_id bigint, order_id bigint, courier_id bigint, "
                             "address_id bigint, rate int, sum decimal(14,2), tip_sum decimal(14,2), "
                             "delivery_ts timestamp_ntz, order_key string, courier_key string, "
                             "courier_version_start timestamp_ntz, address string"),
    ("dds", "version_ids", "dimension string, key string, startdate timestamp_ntz, id bigint"),
    ("dds", "id_ranges", "table_name string, first_id bigint, last_id bigint"),
    ("cdm", "dm_courier_ledger", ", ".join(
        f"{c} {t}" for c, t in zip(LEDGER_COLUMNS, ["string", "string", "int", "int", "int", "decimal(14,2)",
                                                     "decimal(4,2)", "decimal(14,2)", "decimal(14,2)",
                                                     "decimal(14,2)", "decimal(14,2)"]))),
)
# Partitions: the column whose key gives a row's id_month and the time that gives its event_month.
PARTITIONS = {
    **{name: ("object_id", "object_ts") for name in ("api_couriers", "api_restaurants", "api_deliveries", "mongo_orders", "mongo_users")},
    "dm_timestamps": (None, "ts"), "dm_couriers": ("courier_id", None), "dm_restaurants": ("restaurant_id", None),
    "dm_users": ("user_id", None), "version_ids": ("key", None), "dm_orders": ("order_key", None),
    "dm_deliveries": ("delivery_id", "delivery_ts"),
}
SETTLEMENT = ["settlement_year", "settlement_month"]
# What is taken out of the payloads of erased customers' documents and of the deliveries of their orders.
PERSONAL = {"customer": ["name", "login"], "order": ["address"]}
# Rebuilt in part by a load; all other tables only grow, and each of their rows tells which load brought it and when.
REBUILT = ("dm_couriers", "dm_restaurants", "dm_users", "dm_courier_ledger", "couriers_ratings_revenue", "user_snapshot")
LOADED = "load_id string, loaded_at timestamp_ntz"


def event_month(ts: Column) -> Column:
    """Year and month of a time as one number, yyyymm; 0 if unknown."""
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(0))


def months_between(lo: datetime, hi: datetime) -> tuple[int, int]:
    """The first and last event month of all times from ``lo`` to before ``hi``."""
    last = hi - timedelta(microseconds=1)
    return lo.year * 100 + lo.month, last.year * 100 + last.month


@dataclass
class Warehouse:
    """A warehouse rooted at a folder; tables are folders under ``root/layer/name``.

    One load runs at a time.  ``load_id`` and ``loaded_at`` stand on every row it adds.
    """

    spark: SparkSession
    root: str
    on_write: Callable[[str], None] | None = None
    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    loaded_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc).replace(tzinfo=None))
    writes: list = field(default_factory=list)
    registered: bool = False

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def schema(self, name: str) -> str:
        return next(cols for _, n, cols in TABLES if n == name)

    def partitions(self, name: str) -> list[str]:
        if name == "dm_courier_ledger":
            return SETTLEMENT
        key, ts = PARTITIONS.get(name, (None, None))
        return ["id_month"] * (key is not None) + ["event_month"] * (ts is not None)

    def stored_schema(self, name: str) -> str:
        """All columns as stored: the table's own, where its rows came from, and its partitions."""
        own = [self.schema(name)] + [LOADED] * (name not in REBUILT)
        return ", ".join(own + [f"{c} int" for c in self.partitions(name) if c not in SETTLEMENT])

    def read(self, layer: str, name: str, id_months: Sequence[int] | None = None,
             event_months: tuple[int, int] | None = None) -> DataFrame:
        """Current contents, of the given partitions only if any are named; empty before the first write."""
        path = self.path(layer, name)
        if name == "couriers_ratings_revenue":
            df = read_current(self.spark, path)
        else:
            df = self.spark.read.schema(self.stored_schema(name)).parquet(path) if exists(self.spark, path) else None
            # Spark puts partition columns last; tables keep their own order.
            df = df and df.select(*[c.split(" ")[0] for c in self.stored_schema(name).split(", ")])
        if df is None:
            df = self.spark.createDataFrame([], self.stored_schema(name))
        if id_months is not None:
            df = df.where(F.col("id_month").isin(list(id_months)))
        if event_months is not None:
            df = df.where(F.col("event_month").between(*event_months))
        return df

    def around(self, layer: str, name: str, batch: DataFrame, key: str) -> DataFrame:
        """The stored rows that can have a key of ``batch``: those in the partitions of its keys."""
        months = [r[0] for r in batch.select(id_month(key)).distinct().collect()]
        return self.read(layer, name, id_months=months)

    def _placed(self, name: str, rows: DataFrame) -> DataFrame:
        key, ts = PARTITIONS.get(name, (None, None))
        if key:
            rows = rows.withColumn("id_month", id_month(key))
        if ts:
            rows = rows.withColumn("event_month", event_month(F.col(ts)))
        # Few files per partition, but more than one task for a large one.
        return rows.hint("rebalance", *self.partitions(name)) if self.partitions(name) else rows

    def _written(self, name: str) -> None:
        self.writes.append(name)
        if self.on_write is not None:
            self.on_write(name)

    def append(self, layer: str, name: str, rows: DataFrame) -> None:
        columns = [c.split(" ")[0] for c in self.schema(name).split(", ")]
        rows = rows.select(*columns, F.lit(self.load_id).alias("load_id"), ntz(self.loaded_at).alias("loaded_at"))
        append(self._placed(name, rows), self.path(layer, name), self.partitions(name))
        self._written(name)

    def replace(self, layer: str, name: str, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` belong to; ``rows`` must not depend on the table itself."""
        columns = [c.split(" ")[0] for c in self.schema(name).split(", ")]
        overwrite_partitions(self._placed(name, rows.select(*columns)), self.path(layer, name), self.partitions(name))
        self._written(name)

    def rewrite(self, layer: str, name: str, rows: DataFrame, touched: Sequence[tuple]) -> None:
        """Make ``rows``, which have all stored columns, the whole contents of the partitions ``touched``.

        A partition for which there are no rows any more is left empty.
        """
        rewrite_partitions(rows, self.path(layer, name), self.partitions(name), touched)
        self._written(name)

    def reserve_ids(self, name: str, count: int) -> int:
        """Set aside ``count`` ids of a table for good and return the one before the first.

        A load that stops before it uses them leaves a gap, never an id given twice.
        """
        top = self.read("dds", "id_ranges").where(F.col("table_name") == name).agg(F.max("last_id")).first()[0] or 0
        if count:
            row = self.spark.createDataFrame([(name, top + 1, top + count)], self.schema("id_ranges"))
            append(row.select("*", F.lit(self.load_id).alias("load_id"), ntz(self.loaded_at).alias("loaded_at")),
                   self.path("dds", "id_ranges"))
        return top

    def create(self) -> DataFrame:
        """Create the three layers and every table, with the mart's column comments; repeatable.

        Tables are registered in the session catalog as Parquet tables at their
        folders, so they can also be queried with SQL.
        """
        spark = self.spark
        self.registered = True
        for layer in ("stg", "dds", "cdm"):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for layer, name, cols in TABLES:
            path = location = self.path(layer, name)
            if name == "couriers_ratings_revenue":
                if read_current(spark, path) is None:
                    replace_table(spark, tariff(spark), path)
                location = current_path(spark, path)
            elif not exists(spark, path):
                append(spark.createDataFrame([], self.stored_schema(name)), path, self.partitions(name))
            cols = self.stored_schema(name)
            if name == "dm_courier_ledger":
                cols = ", ".join(f"{c} COMMENT '{LEDGER_COMMENTS[c.split(' ')[0]]}'" for c in cols.split(", "))
            by = self.partitions(name)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {layer}.{name} ({cols}) USING parquet "
                      f"{'PARTITIONED BY (' + ', '.join(by) + ')' if by else ''} LOCATION '{location}'")
            # The catalog names this warehouse's folders, even if another warehouse registered them before.
            spark.sql(f"ALTER TABLE {layer}.{name} SET LOCATION '{location}'")
            if by:
                spark.sql(f"ALTER TABLE {layer}.{name} RECOVER PARTITIONS")
        rows = []
        for layer, name, _ in TABLES:
            for col in spark.catalog.listColumns(f"{layer}.{name}"):
                rows.append((layer, name, col.name, col.dataType, col.description))
        return spark.createDataFrame(rows, "layer string, table_name string, column_name string, "
                                           "data_type string, comment string")


# --- staging ---------------------------------------------------------------------------------

def _in_window(ts: Column, lo: datetime, hi: datetime, include_earlier: bool) -> Column:
    return (ts < ntz(hi)) if include_earlier else ((ts >= ntz(lo)) & (ts < ntz(hi)))


def _stage_changes(wh: Warehouse, name: str, new: DataFrame, order: list[str]) -> DataFrame:
    """New rows of a versioned feed whose payload differs from the key's previous staged row.

    Only keys of the batch are compared, with the stored rows of their partitions.
    """
    stored = wh.around("stg", name, new, "object_id")
    position = F.col("page_offset") if name != "mongo_users" else F.lit(0).alias("page_offset")
    prev = last_per_key(stored.select("object_id", "object_ts", position, "object_value"),
                        ["object_id"], ["object_ts", "page_offset"])
    carried = prev.select("object_id", "object_ts", "page_offset", F.lit(None).cast("string").alias("record"),
                          "object_value", F.lit(True).alias("_carried"))
    candidates = new.select("object_id", "object_ts", "page_offset", "record", "object_value",
                            F.lit(False).alias("_carried"))
    changes = change_rows(carried.unionByName(candidates), "object_id", order, "object_value")
    fresh = written(changes.where(~F.col("_carried")).withColumn("payload_hash", F.sha2("object_value", 256)), "changed")
    return absent_rows(fresh, stored, ["object_id", "object_ts", "payload_hash"])


def stage_snapshots(wh: Warehouse, source_dir: str, feed: str, table: str, lo: datetime, hi: datetime,
                    first: bool) -> None:
    recs = feed_records(read_raw(wh.spark, source_dir, feed)).where(_in_window(F.col("fetched_at"), lo, hi, first))
    _quarantine(wh, feed, recs.where(F.col("reason").isNotNull())
                .select("object_id", F.col("fetched_at").alias("object_ts"), "reason", "record"), "record")
    recs = valid(recs).select(
        "object_id", F.col("fetched_at").alias("object_ts"), "page_offset", "record",
        F.col("payload").alias("object_value"))
    recs = written(recs, "arrived")
    if recs.isEmpty():
        return
    wh.append("stg", table, _stage_changes(wh, table, recs, ["object_ts", "page_offset", "record", F.col("_carried").desc()]))


def sound_fetches(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """The rows of the delivery feed whose fetches were not withdrawn as faulty."""
    for period in wh.read("stg", "withdrawals").select("fetched_from", "fetched_to").distinct().collect():
        feed = feed.where(~_in_window(F.col("fetched_at"), period.fetched_from, period.fetched_to, False))
    return feed


def erased_keys(wh: Warehouse, kind: str) -> DataFrame:
    """Ids of the erased customers, or of their orders, as ``_erased``."""
    return wh.read("stg", "erased").where(F.col("kind") == kind).select(F.col("key").alias("_erased")).distinct()


def without_erased(wh: Warehouse, rows: DataFrame, kind: str) -> DataFrame:
    """The rows, with personal data taken out of ``object_value`` where it concerns an erased customer.

    ``kind`` tells whether the payloads are documents of a ``customer`` or deliveries of an ``order``.
    """
    erased = erased_keys(wh, kind)
    if erased.isEmpty():
        return rows
    parsed = J.with_object(rows, "object_value", "_o")
    key = F.col("object_id") if kind == "customer" else J.as_text(J.field(F.col("_o"), "order_id"))
    # Only payloads of erased customers are written anew, which takes far longer than reading them.
    bare = J.payload(J.parse_object("object_value"), PERSONAL[kind])
    value = F.when(F.col("_erased").isNotNull(), bare).otherwise(F.col("object_value"))
    return (parsed.select(*rows.columns, key.alias("_key")).join(erased, F.col("_key") == F.col("_erased"), "left")
            .withColumn("object_value", value).select(*rows.columns))


def _append_payloads(wh: Warehouse, name: str, arrived: DataFrame) -> None:
    """Stage the payloads that their object does not have yet.

    Payloads are compared by hash, so their texts are read only to store new ones.
    """
    keys = ["object_id", "payload_hash"]
    new = written(arrived.withColumn("payload_hash", F.sha2("object_value", 256)), "arrived")
    stored = wh.around("stg", name, new, "object_id")
    if not stored.isEmpty():
        new = new.join(written(absent_rows(new.select(*keys), stored, keys), "unstaged"), keys, "left_semi")
    wh.append("stg", name, new)


def stage_deliveries(wh: Warehouse, source_dir: str, lo: datetime, hi: datetime, first: bool) -> None:
    recs = delivery_records(sound_fetches(wh, read_raw(wh.spark, source_dir, "delivery_feed")))
    # Only what is staged or quarantined is kept of the parsed records.
    recs = recs.where(_in_window(F.col("window_start"), lo, hi, first)).select(
        "delivery_id", "delivery_ts", "payload", "fetched_at", "window_start", "page_offset", "reason",
        F.when(F.col("reason").isNotNull(), F.col("record")).alias("record")).persist()
    _quarantine(wh, "delivery_feed", recs.where(F.col("reason").isNotNull())
                .select(F.col("delivery_id").alias("object_id"), F.col("delivery_ts").alias("object_ts"), "reason", "record"),
                "record")
    keyed = valid(recs).select(F.col("delivery_id").alias("object_id"), F.col("payload").alias("object_value"),
                               F.col("delivery_ts").alias("object_ts"), "fetched_at", "window_start", "page_offset")
    first_copy = first_per_key(without_erased(wh, keyed, "order"), ["object_id", "object_value"],
                               ["fetched_at", "window_start", "page_offset", "object_ts"])
    _append_payloads(wh, "api_deliveries", first_copy)
    recs.unpersist()


def _quarantine_documents(wh: Warehouse, source: str, docs: DataFrame, lo: datetime, hi: datetime, first: bool) -> None:
    """Quarantine invalid documents of a window; those without a readable time belong to every window."""
    inside = F.col("update_ts").isNull() | _in_window(F.col("update_ts"), lo, hi, first)
    _quarantine(wh, source, docs.where(F.col("reason").isNotNull() & inside)
                .select("object_id", F.col("update_ts").alias("object_ts"), "reason", "doc"), "doc")


def stage_orders(wh: Warehouse, source_dir: str, lo: datetime, hi: datetime, first: bool) -> None:
    docs = order_documents(read_raw(wh.spark, source_dir, "order_docs"))
    # Each document is parsed once, for staging and quarantine alike.
    parsed = docs.where(F.col("update_ts").isNull() | _in_window(F.col("update_ts"), lo, hi, first)).select(
        "object_id", "update_ts", "payload", "reason", F.when(F.col("reason").isNotNull(), F.col("doc")).alias("doc")).persist()
    _quarantine_documents(wh, "order_docs", parsed, lo, hi, first)
    docs = valid(parsed).where(_in_window(F.col("update_ts"), lo, hi, first))
    new = (docs.groupBy("object_id", F.col("payload").alias("object_value"))
           .agg(F.min("update_ts").alias("object_ts")))
    _append_payloads(wh, "mongo_orders", new)
    parsed.unpersist()


def stage_users(wh: Warehouse, source_dir: str, lo: datetime, hi: datetime, first: bool) -> None:
    docs = user_documents(read_raw(wh.spark, source_dir, "user_docs"))
    _quarantine_documents(wh, "user_docs", docs, lo, hi, first)
    docs = valid(docs).where(_in_window(F.col("update_ts"), lo, hi, first)).select(
        "object_id", F.col("update_ts").alias("object_ts"), F.lit(0).alias("page_offset"),
        F.col("doc").alias("record"), F.col("payload").alias("object_value"))
    docs = written(without_erased(wh, docs, "customer"), "arrived")
    if docs.isEmpty():
        return
    wh.append("stg", "mongo_users", _stage_changes(wh, "mongo_users", docs, ["object_ts", F.col("_carried").desc(), "record"]))


def _quarantine(wh: Warehouse, source: str, rejects: DataFrame, text: str | None = None) -> None:
    """Keep each rejected row once, with its text; a row without a text is told apart by its id and time."""
    content = F.col(text) if text else F.lit(None).cast("string")
    told_by = F.coalesce(content, F.to_json(F.struct("object_id", "object_ts")))
    rows = rejects.select(F.lit(source).alias("source"), "object_id", "object_ts", "reason", content.alias("record"),
                          F.sha2(told_by, 256).alias("digest"))
    rows = written(rows, "rejected")
    if rows.isEmpty():
        return
    wh.append("stg", "quarantine", insert_if_absent(rows, wh.read("stg", "quarantine"), ["source", "reason", "digest"]))


# --- dimensions ------------------------------------------------------------------------------

def _staged_between(wh: Warehouse, name: str, lo: datetime, hi: datetime, first: bool) -> DataFrame:
    """Staged rows of the range, read from its months' partitions only."""
    return (wh.read("stg", name, event_months=None if first else months_between(lo, hi))
            .where(_in_window(F.col("object_ts"), lo, hi, first)))


def _delivery_fields(staged: DataFrame) -> DataFrame:
    """Typed fields read back from staged delivery payloads."""
    return J.with_object(staged, "object_value", "_o").select(
        "*", J.as_text(J.field(F.col("_o"), "address")).alias("address"),
        J.as_text(J.field(F.col("_o"), "order_id")).alias("order_id"),
        J.as_text(J.field(F.col("_o"), "courier_id")).alias("courier_key"),
        J.integer(J.field(F.col("_o"), "rate")).alias("rate"),
        J.money(J.field(F.col("_o"), "sum")).alias("sum"),
        J.money(J.field(F.col("_o"), "tip_sum")).alias("tip_sum")).drop("_o")


def _append_values(wh: Warehouse, name: str, values: DataFrame, stored: DataFrame, key: str, order: list) -> None:
    """Give each value that is not in ``stored`` an id of its own, for good."""
    new = written_if_filled(absent_rows(values, stored, [key]), [key], name)
    require_empty(duplicate_keys(new, [key]), f"{name}: duplicate {key}")
    wh.append("dds", name, assign_ids(new, order, start=wh.reserve_ids(name, new.count())))


def load_addresses(wh: Warehouse, lo: datetime, hi: datetime, first: bool) -> None:
    staged = _delivery_fields(_staged_between(wh, "api_deliveries", lo, hi, first))
    values = written(staged.where(F.col("address").isNotNull()).groupBy("address")
                     .agg(F.min("window_start").alias("_first_window")), "addresses")
    _append_values(wh, "dm_addresses", values, wh.read("dds", "dm_addresses"), "address", ["_first_window", "address"])


def load_timestamps(wh: Warehouse, lo: datetime, hi: datetime, first: bool) -> None:
    ts = (_staged_between(wh, "api_deliveries", lo, hi, first).select(F.col("object_ts").alias("ts"))
          .unionByName(_staged_between(wh, "mongo_orders", lo, hi, first).select(F.col("object_ts").alias("ts")))
          .where(F.col("ts").isNotNull()).distinct())
    add_instants(wh, ts, None if first else months_between(lo, hi))


def add_instants(wh: Warehouse, ts: DataFrame, event_months: tuple[int, int] | None) -> None:
    """Give each instant that the time dimension lacks an id; all lie in the given months."""
    ts = written(ts, "instants")
    parts = ts.select("ts", F.year("ts").cast("smallint").alias("year"), F.month("ts").cast("smallint").alias("month"),
                      F.dayofmonth("ts").cast("smallint").alias("day"), time_of_day(F.col("ts")).alias("time"),
                      F.to_date("ts").alias("date"))
    ok = parts
    for _, rule in time_rules():
        ok = ok.where(rule)
    _quarantine(wh, "dm_timestamps", parts.join(ok.select("ts"), "ts", "left_anti")
                .select(F.lit(None).cast("string").alias("object_id"), F.col("ts").alias("object_ts"),
                        F.lit("range").alias("reason")))
    stored = wh.read("dds", "dm_timestamps", event_months=event_months)
    _append_values(wh, "dm_timestamps", ok, stored, "ts", ["ts"])


def _contents(versions: DataFrame, key: str, columns: list[str]) -> dict[int, tuple]:
    """For each key month, the number of rows and the sum of their hashes."""
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in versions.groupBy(id_month(key)).agg(F.count("*"), total).collect()}


def _relink(wh: Warehouse, name: str, key: str, attrs: list[str], versions: DataFrame) -> None:
    """Replace the touched partitions of a history, and give new versions ids.

    The registry of ids only grows.  A version keeps its id when a late record
    moves its start: the first registered start inside the version decides.
    """
    versions = written(versions, "versions")
    if versions.isEmpty():
        return
    registry = wh.around("dds", "version_ids", versions, key).where(F.col("dimension") == name)
    known = registry.select(F.col("key").alias("_key"), F.col("startdate").alias("_start"), F.col("id").alias("_id"))
    inside = (F.col(key) == F.col("_key")) & (F.col("_start") >= F.col("startdate")) & (F.col("_start") < F.col("enddate"))
    found = (versions.join(known, inside).groupBy(key, "startdate", "enddate", *attrs)
             .agg(F.min_by("_id", F.struct("_start", "_id")).alias("id")))
    linked = written(versions.join(found.select(key, "startdate", "id"), [key, "startdate"], "left"), "linked")
    unknown = linked.where("id IS NULL").drop("id")
    fresh = assign_ids(unknown, [key, "startdate"], start=wh.reserve_ids(name, unknown.count()))
    rows = linked.where("id IS NOT NULL").unionByName(fresh.select(*linked.columns))
    rows = written_if_filled(rows, ["id", key, "startdate"], name)
    require_empty(duplicate_keys(rows, [key, "startdate"]), f"{name}: duplicate versions")
    starts = rows.select(F.lit(name).alias("dimension"), F.col(key).alias("key"), "startdate", "id")
    wh.append("dds", "version_ids", absent_rows(starts, registry, ["dimension", "key", "startdate"]))
    # Partitions that come out as they were stay untouched.
    columns = ["id", key, *attrs, "startdate", "enddate"]
    new, old = (_contents(df, key, columns) for df in (rows, wh.around("dds", name, rows, key)))
    changed = [month for month, contents in new.items() if old.get(month) != contents]
    if changed:
        wh.replace("dds", name, rows.where(id_month(key).isin(changed)))


def _touched(wh: Warehouse, table: str, lo: datetime, hi: datetime, first: bool) -> DataFrame:
    """All staged rows of the key months that have rows in the range, parsed."""
    staged = _staged_between(wh, table, lo, hi, first)
    return J.with_object(wh.around("stg", table, staged, "object_id"), "object_value")


def load_named_history(wh: Warehouse, table: str, name: str, key: str, attr: str, lo: datetime, hi: datetime, first: bool) -> None:
    """Re-link the couriers or restaurants whose partitions the range touches."""
    recs = _touched(wh, table, lo, hi, first).select(
        F.col("object_id").alias(key), "object_ts", "page_offset", "object_value", J.as_string(J.field(F.col("obj"), "name")).alias(attr))
    _quarantine(wh, table, recs.where(F.col(attr).isNull()).select(
        F.col(key).alias("object_id"), "object_ts", F.lit("missing_name").alias("reason"), "object_value"), "object_value")
    _relink(wh, name, key, [attr], versions_from_runs(
        recs.where(F.col(attr).isNotNull()).drop("object_value"), key, [attr], "object_ts", ["object_ts", "page_offset", attr]))


def load_users(wh: Warehouse, lo: datetime, hi: datetime, first: bool) -> None:
    obj = F.col("obj")
    recs = _touched(wh, "mongo_users", lo, hi, first).select(
        F.col("object_id").alias("user_id"), "object_ts", "object_value", J.as_string(J.field(obj, "name")).alias("user_name"),
        J.as_string(J.field(obj, "login")).alias("login"))
    # Erased customers keep the versions they have.
    erased = erased_keys(wh, "customer")
    recs = recs.join(erased, F.col("user_id") == F.col("_erased"), "left_anti")
    named = F.col("user_name").isNotNull() & F.col("login").isNotNull()
    _quarantine(wh, "mongo_users", recs.where(~named).select(
        F.col("user_id").alias("object_id"), "object_ts", F.lit("missing_name").alias("reason"), "object_value"), "object_value")
    versions = versions_from_runs(recs.where(named).drop("object_value"), "user_id", ["user_name", "login"], "object_ts",
                                  ["object_ts", "user_name", "login"])
    if not erased.isEmpty():
        kept = wh.around("dds", "dm_users", _staged_between(wh, "mongo_users", lo, hi, first), "object_id")
        versions = versions.unionByName(kept.join(erased, F.col("user_id") == F.col("_erased"), "left_semi").select(*versions.columns))
    _relink(wh, "dm_users", "user_id", ["user_name", "login"], versions)


def load_histories(wh: Warehouse, lo: datetime, hi: datetime, first: bool) -> None:
    load_named_history(wh, "api_couriers", "dm_couriers", "courier_id", "courier_name", lo, hi, first)
    load_named_history(wh, "api_restaurants", "dm_restaurants", "restaurant_id", "restaurant_name", lo, hi, first)
    load_users(wh, lo, hi, first)


# --- facts -----------------------------------------------------------------------------------

def load_orders(wh: Warehouse, lo: datetime, hi: datetime, first: bool) -> None:
    staged = J.with_object(_staged_between(wh, "mongo_orders", lo, hi, first), "object_value")
    obj = F.col("obj")
    rows = staged.select(F.col("object_id").alias("order_key"), F.col("object_ts").alias("ts"),
                         J.path_string(J.field(obj, "statuses"), "$[0].status").alias("order_status"),
                         J.oid(J.field(obj, "user"), '$.id["$oid"]').alias("user_key"),
                         J.oid(J.field(obj, "restaurant"), '$.id["$oid"]').alias("restaurant_key"))
    rows = written(rows, "orders")
    users = with_validity(wh.around("dds", "dm_users", rows, "user_key"), "user_id")
    restaurants = with_validity(wh.read("dds", "dm_restaurants"), "restaurant_id")
    rows = asof_join(rows, "user_key", "ts", users, "user_id", [("id", "user_id"), ("startdate", "user_version_start")])
    rows = asof_join(rows, "restaurant_key", "ts", restaurants, "restaurant_id",
                     [("id", "restaurant_id"), ("startdate", "restaurant_version_start")])
    reason = (F.when(F.col("order_status").isNull(), F.lit("empty_statuses"))
              .when(F.col("user_key").isNull(), F.lit("missing_user"))
              .when(F.col("restaurant_key").isNull(), F.lit("missing_restaurant"))
              .when(F.col("user_id").isNull(), F.lit("unknown_user"))
              .when(F.col("restaurant_id").isNull(), F.lit("unknown_restaurant")))
    rows = rows.withColumn("reason", reason).persist()
    _quarantine(wh, "mongo_orders", rows.where(F.col("reason").isNotNull())
                .select(F.col("order_key").alias("object_id"), F.col("ts").alias("object_ts"), "reason"))
    keys = ["order_key", "order_status", "user_version_start", "restaurant_version_start"]
    facts = (rows.where(F.col("reason").isNull())
             .groupBy(*keys, "user_key", "user_id", "restaurant_key", "restaurant_id").agg(F.min("ts").alias("ts")))
    facts = absent_rows(facts, wh.around("dds", "dm_orders", rows, "order_key"), keys)
    months = None if first else months_between(lo, hi)
    times = wh.read("dds", "dm_timestamps", event_months=months).select(F.col("ts"), F.col("id").alias("timestamp_id"))
    new = written_if_filled(facts.join(times, "ts", "left"), ["user_id", "restaurant_id", "timestamp_id"], "dm_orders")
    rows.unpersist()
    wh.append("dds", "dm_orders", assign_ids(
        new, ["order_key", "ts", "order_status", "user_version_start", "restaurant_version_start"],
        start=wh.reserve_ids("dm_orders", new.count())))


def checked_deliveries(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Staged deliveries with the ids of their order and courier version, and the first check they fail."""
    staged = written(_delivery_fields(staged).drop("object_value", "payload_hash", "load_id", "loaded_at"), "deliveries")
    orders = wh.around("dds", "dm_orders", staged, "order_id")
    order_rows = orders.select("order_key", F.col("ts").alias("startdate"), "id").withColumn(
        "enddate", F.lit(None).cast("timestamp_ntz"))
    order_rows = with_validity(_order_spans(order_rows), "order_key")
    couriers = with_validity(wh.read("dds", "dm_couriers"), "courier_id")
    rows = staged.withColumnRenamed("object_id", "delivery_id").withColumnRenamed("object_ts", "delivery_ts")
    rows = asof_join(rows, "order_id", "delivery_ts", order_rows, "order_key", [("id", "order_fk")])
    rows = asof_join(rows, "courier_key", "delivery_ts", couriers, "courier_id",
                     [("id", "courier_fk"), ("startdate", "courier_version_start")])
    rows = rows.join(erased_keys(wh, "order"), F.col("order_id") == F.col("_erased"), "left")
    reason = (F.when(F.col("rate").isNull(), F.lit("bad_rate"))
              .when(F.col("sum").isNull() | F.col("tip_sum").isNull(), F.lit("bad_money"))
              .when(F.col("address").isNull() & F.col("_erased").isNull(), F.lit("null_address"))
              .when(F.col("order_fk").isNull(), F.lit("unknown_order"))
              .when(F.col("courier_fk").isNull(), F.lit("unknown_courier")))
    return rows.withColumn("reason", reason).drop("_erased")


def first_passing(checked: DataFrame) -> DataFrame:
    """Each delivery's first record, in fetch order, that passes all checks."""
    passing = checked.where(F.col("reason").isNull())
    return first_per_key(passing.select("delivery_id", "delivery_ts", "order_id", "order_fk", "courier_key",
                                        "courier_fk", "courier_version_start", "address", "rate", "sum",
                                        "tip_sum", "fetched_at", "window_start", "page_offset"),
                         ["delivery_id"], list(FETCH_ORDER))


def with_fact_ids(wh: Warehouse, chosen: DataFrame, event_months: tuple[int, int]) -> DataFrame:
    """Columns of the delivery fact, all but its own id, for deliveries of the given months."""
    times = wh.read("dds", "dm_timestamps", event_months=event_months).select(F.col("ts").alias("delivery_ts"), F.col("id").alias("ts_id"))
    addresses = wh.read("dds", "dm_addresses").select("address", F.col("id").alias("address_id"))
    return chosen.join(times, "delivery_ts", "left").join(addresses, "address", "left").select(
        "delivery_id", "ts_id", F.col("order_fk").alias("order_id"), F.col("courier_fk").alias("courier_id"),
        "address_id", "rate", "sum", "tip_sum", "delivery_ts", F.col("order_id").alias("order_key"),
        "courier_key", "courier_version_start", "address")


def load_deliveries(wh: Warehouse, lo: datetime, hi: datetime) -> None:
    rows = checked_deliveries(wh, _staged_between(wh, "api_deliveries", lo, hi, False)).persist()
    _quarantine(wh, "api_deliveries", rows.where(F.col("reason").isNotNull())
                .select(F.col("delivery_id").alias("object_id"), F.col("delivery_ts").alias("object_ts"), "reason"))
    # Stored deliveries keep the record they have, so only records of the others are chosen from.
    chosen = first_passing(absent_rows(rows, wh.around("dds", "dm_deliveries", rows, "delivery_id"), ["delivery_id"]))
    # Only an erased address has no id.
    new = with_fact_ids(wh, chosen, months_between(lo, hi)).withColumn(
        "_place", F.coalesce("address_id", F.when(F.col("address").isNull(), 0)))
    new = written_if_filled(new, ["ts_id", "order_id", "courier_id", "_place"], "dm_deliveries")
    rows.unpersist()
    wh.append("dds", "dm_deliveries", assign_ids(new, ["delivery_ts", "delivery_id"],
                                                 start=wh.reserve_ids("dm_deliveries", new.count())))


def load_ledger(wh: Warehouse, lo: datetime, hi: datetime) -> None:
    """Replace the ledger of the months that the range touches, from the stored deliveries.

    Other months keep their measures.  They are rewritten only if they show a
    courier who has another name by now.
    """
    couriers = wh.read("dds", "dm_couriers")
    deliveries = delivery_fact_view(wh, months_between(lo, hi))
    wh.replace("cdm", "dm_courier_ledger", monthly_ledger(price_deliveries(deliveries, tariff(wh.spark)), couriers))
    names = current_versions(couriers).select("courier_id", "courier_name")
    update_from(wh.read("cdm", "dm_courier_ledger"), wh.path("cdm", "dm_courier_ledger"), names, ["courier_id"], SETTLEMENT)


def _order_spans(rows: DataFrame) -> DataFrame:
    """Order fact rows as spans: each row valid until the order's next row."""
    return close_versions(rows.drop("enddate"), "order_key", ["startdate", "id"])


# --- runs ------------------------------------------------------------------------------------

def _bounds(start: date, end: date) -> tuple[datetime, datetime]:
    return datetime(start.year, start.month, start.day), datetime(end.year, end.month, end.day) + timedelta(days=1)


def load_range(wh: Warehouse, source_dir: str, start: date, end: date, first: bool) -> None:
    """Stage, then load dimensions, facts and the ledger's months, for every staged time in [start, end].

    ``first`` also takes documents, snapshots and windows from before ``start`` (the first
    run of a warehouse); deliveries made before ``start`` stay in staging.
    Every step adds only what is not stored yet, so a run stopped midway is simply
    started again, and running a range again loads records that reached the
    source since.
    """
    lo, hi = _bounds(start, end)
    stage_snapshots(wh, source_dir, "courier_feed", "api_couriers", lo, hi, first)
    stage_snapshots(wh, source_dir, "restaurant_feed", "api_restaurants", lo, hi, first)
    stage_deliveries(wh, source_dir, lo, hi, first)
    stage_orders(wh, source_dir, lo, hi, first)
    stage_users(wh, source_dir, lo, hi, first)
    load_addresses(wh, lo, hi, first)
    load_timestamps(wh, lo, hi, first)
    load_histories(wh, lo, hi, first)
    load_orders(wh, lo, hi, first)
    load_deliveries(wh, lo, hi)
    load_ledger(wh, lo, hi)


def load_day(wh: Warehouse, source_dir: str, day: date, first_day: date = FIRST_DAY) -> None:
    """The daily load of one day; running it again adds only records that arrived late."""
    load_range(wh, source_dir, day, day, first=day <= first_day)


def run_days(wh: Warehouse, source_dir: str, start: date, end: date) -> None:
    """Daily loads for every day from ``start`` to ``end``, in order."""
    day = start
    while day <= end:
        load_day(wh, source_dir, day, first_day=start)
        day += timedelta(days=1)


def backfill(wh: Warehouse, source_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY) -> None:
    """Catch the warehouse up over a range in one pass; safe to repeat or to resume."""
    load_range(wh, source_dir, start, end, first=True)


def delivery_fact_view(wh: Warehouse, event_months: tuple[int, int] | None = None) -> DataFrame:
    """The delivery fact with business keys, of the given months of delivery or of all."""
    return wh.read("dds", "dm_deliveries", event_months=event_months).select(
        "delivery_id", "delivery_ts", "order_key", F.col("courier_key").alias("courier_id"),
        "courier_version_start", "address", "rate", "sum", "tip_sum")


def backfill_range(spark: SparkSession, source_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY) -> DataFrame:
    """Backfill a new warehouse over the range, run it again, and return the delivery fact."""
    wh = Warehouse(spark, job_folder(spark, "warehouse"))
    backfill(wh, source_dir, start, end)
    backfill(wh, source_dir, start, end)
    return delivery_fact_view(wh)


class Interrupted(RuntimeError):
    """Raised by the resume drill to stop a load right after a table write."""


def resume_interrupted_backfill(spark: SparkSession, source_dir: str, stops: tuple = (3, 9, 14)) -> DataFrame:
    """Stop a backfill after given table writes, restart it each time, and return the final fact.

    Each restart repeats the writes already done (they add nothing) and carries on.
    """
    root = job_folder(spark, "warehouse")
    for stop_after in stops:
        def stop(name: str, count=[0], limit=stop_after) -> None:
            count[0] += 1
            if count[0] == limit:
                raise Interrupted(f"stopped after write {limit} ({name})")
        try:
            backfill(Warehouse(spark, root, on_write=stop), source_dir)
        except Interrupted:
            pass
    wh = Warehouse(spark, root)
    backfill(wh, source_dir)
    return delivery_fact_view(wh)


def first_known(versions: DataFrame, key: str, alias: str) -> DataFrame:
    """When each key's first version began, as ``alias, {alias}_known``."""
    return versions.groupBy(F.col(key).alias(alias)).agg(F.min("startdate").alias(f"{alias}_known"))


def orders_with_known_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with the times their user (``u_known``) and restaurant (``r_known``) were first known."""
    users = user_lookup(read_raw(spark, source_dir, "user_docs"))
    restaurants = restaurant_lookup(read_raw(spark, source_dir, "restaurant_feed"))
    orders = staged_orders(read_raw(spark, source_dir, "order_docs")).select(
        "object_id", "object_ts", "user_id", "restaurant_id", "first_status")
    return (orders.join(first_known(users, "user_id", "u"), F.col("user_id") == F.col("u"), "left")
            .join(first_known(restaurants, "restaurant_id", "r"), F.col("restaurant_id") == F.col("r"), "left"))


def daily_load_fact(spark: SparkSession, source_dir: str, start: date = FIRST_DAY,
                    end: date = LAST_DAY) -> DataFrame:
    """The delivery fact that daily loads of every day from ``start`` to ``end``, in order, leave.

    Computed in one set-based pass with the same rules as the day-by-day runs:
    the run of a row is the day of its staged time (documents from before ``start``
    run on ``start``).  At its run a delivery record is loaded only if its
    request window has already been staged (window start on or before the run
    day), its order entered the order fact at an earlier or the same run, and
    its courier had a named snapshot fetched by then.  Among such records the
    first passing one in fetch order wins; records of deliveries that arrive
    only in later windows stay in staging.
    """
    first_day, last_day = F.lit(start), F.lit(end)

    def run_day(ts: Column) -> Column:
        return F.greatest(F.to_date(ts), first_day)

    couriers = courier_lookup(read_raw(spark, source_dir, "courier_feed"))
    orders = orders_with_known_sides(spark, source_dir)
    # An order row enters the fact at its run if its status, user and restaurant resolve then.
    order_run = run_day("object_ts")
    next_day = F.date_add(order_run, 1).cast("timestamp_ntz")
    ready = (orders.where(F.col("first_status").isNotNull() & (order_run <= last_day)
                          & (F.col("u_known") < next_day) & (F.col("r_known") < next_day))
             .groupBy(F.col("object_id").alias("_order")).agg(F.min(order_run).alias("_order_day")))

    recs = valid(delivery_records(read_raw(spark, source_dir, "delivery_feed")))
    recs = recs.withColumn("_run", F.to_date("delivery_ts"))
    recs = recs.where(F.col("_run").between(first_day, last_day) & (F.to_date("window_start") <= F.col("_run")))
    recs = recs.join(ready, F.col("order_id") == F.col("_order"), "left")
    recs = asof_join(recs, "courier_id", "delivery_ts", couriers, "courier_id",
                     [("startdate", "courier_version_start")])
    known = first_known(couriers, "courier_id", "c")
    recs = recs.join(known, F.col("courier_id") == F.col("c"), "left")
    passing = recs.where(
        F.col("rate").isNotNull() & F.col("sum").isNotNull() & F.col("tip_sum").isNotNull()
        & F.col("address").isNotNull() & (F.col("_order_day") <= F.col("_run"))
        & (F.col("c_known") < F.date_add(F.col("_run"), 1).cast("timestamp_ntz")))
    chosen = first_per_key(passing.select("delivery_id", "delivery_ts", F.col("order_id").alias("order_key"),
                                          "courier_id", "courier_version_start", "address", "rate", "sum",
                                          "tip_sum", "fetched_at", "window_start", "page_offset"),
                           ["delivery_id"], list(FETCH_ORDER))
    return chosen.select("delivery_id", "delivery_ts", "order_key", "courier_id", "courier_version_start",
                         "address", "rate", "sum", "tip_sum")
