"""Data-quality reports over the raw feeds, run before (or instead of) a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehouse.functions import jsonpaths as J
from routehouse.functions.text import squash
from routehouse.operators.dedup import first_per_key, last_per_key
from routehouse.session import job_folder
from routehouse.sinks import overwrite
from routehouse.sources.raw import read_raw
from routehouse.sources.records import (COURIER_FIELDS, DELIVERY_FIELDS, ORDER_FIELDS, RESTAURANT_FIELDS,
                                        USER_FIELDS, delivery_records, feed_records, order_documents,
                                        restaurant_documents, user_documents, valid)

PAGE_SIZE = 50
HOT_KEY_SHARE = 0.01


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _at(obj: Column, path: str) -> Column:
    """The variant at a dotted path from the top-level map: ``user.id.$oid``, ``statuses[0].status``."""
    head, _, rest = path.partition(".")
    index = ""
    if "[" in head:
        head, index = head.split("[", 1)
        index = "[" + index
    top = J.field(obj, head)
    tail = index + ("." + rest if rest else "")
    if not tail:
        return top
    json_path = "$" + "".join(f'["{p}"]' if p.startswith("$") else ("" if p.startswith("[") else ".") + p
                              for p in _split_path(tail))
    return F.try_variant_get(top, json_path, "variant")


def _split_path(tail: str) -> list[str]:
    parts: list[str] = []
    for piece in tail.split("."):
        if not piece:
            continue
        while "[" in piece:
            name, _, after = piece.partition("[")
            if name:
                parts.append(name)
            idx, _, piece = after.partition("]")
            parts.append(f"[{idx}]")
        if piece:
            parts.append(piece)
    return parts


def _missing(value: Column) -> Column:
    return value.isNull() | F.coalesce(F.is_variant_null(value), F.lit(False))


# Required fields of each raw source, as paths into the parsed record.
REQUIRED_FIELDS = {
    "courier_feed": ("_id", "name"),
    "restaurant_feed": ("_id", "name"),
    "delivery_feed": ("delivery_id", "delivery_ts", "order_id", "courier_id", "address", "rate", "sum", "tip_sum"),
    "order_docs": ("_id.$oid", "update_ts.$date", "user.id.$oid", "restaurant.id.$oid", "statuses[0].status"),
    "user_docs": ("_id.$oid", "update_ts.$date", "name", "login"),
}
TEXT_COLUMN = {"courier_feed": "record", "restaurant_feed": "record", "delivery_feed": "record",
               "order_docs": "doc", "user_docs": "doc", "restaurant_docs": "doc"}


def _parsed(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    raw = read_raw(spark, source_dir, source)
    return J.with_object(raw, TEXT_COLUMN[source]).where(F.col("obj").isNotNull())


def check_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and required field, how many parsed rows lack it (absent or JSON null)."""
    frames = []
    for source, fields in REQUIRED_FIELDS.items():
        parsed = _parsed(spark, source_dir, source)
        counts = parsed.agg(*[F.count_if(_missing(_at(F.col("obj"), f))).alias(f"f{i}")
                              for i, f in enumerate(fields)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(source).alias("source"), F.lit(f).alias("field"), F.col(f"f{i}").alias("rows"))
            for i, f in enumerate(fields)])).alias("s"))
        frames.append(stacked.select("s.source", "s.field", F.col("s.rows").cast("bigint").alias("rows")))
    return _union(frames)


def _relation(name: str, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Dangling row and key counts of one child-to-parent relation (always one row)."""
    parents = parent.select(F.col("value").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    orphans = (child.where(F.col("value").isNotNull())
               .join(parents, F.col("value") == F.col("_p"), "left_anti"))
    return orphans.agg(F.count(F.lit(1)).alias("dangling_rows"),
                       F.count_distinct("value").alias("dangling_keys")).select(
        F.lit(name).alias("relation"), "dangling_rows", "dangling_keys")


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dangling references between feeds, documents and bonus tables, per relation."""
    deliveries = _parsed(spark, source_dir, "delivery_feed")
    couriers = _parsed(spark, source_dir, "courier_feed")
    restaurants = _parsed(spark, source_dir, "restaurant_feed")
    orders = _parsed(spark, source_dir, "order_docs")
    users = _parsed(spark, source_dir, "user_docs")
    menus = _parsed(spark, source_dir, "restaurant_docs")
    obj = F.col("obj")
    user_ids = users.select(J.oid(J.field(obj, "_id")).alias("value"))
    order_ids = orders.select(J.oid(J.field(obj, "_id")).alias("value"))
    items = orders.select(F.explode(F.try_variant_get(J.field(obj, "order_items"), "$", "array<variant>")).alias("i"))
    menu_items = menus.select(F.explode(F.try_variant_get(J.field(obj, "menu"), "$", "array<variant>")).alias("i"))
    bonus_users = read_raw(spark, source_dir, "bonus_users")
    outbox = J.with_object(read_raw(spark, source_dir, "bonus_outbox"), "event_value", "v")
    return _union([
        _relation("delivery_order", deliveries.select(J.as_text(J.field(obj, "order_id")).alias("value")), order_ids),
        _relation("delivery_courier", deliveries.select(J.as_text(J.field(obj, "courier_id")).alias("value")),
                  couriers.select(J.as_text(J.field(obj, "_id")).alias("value"))),
        _relation("order_user", orders.select(J.oid(J.field(obj, "user"), '$.id["$oid"]').alias("value")), user_ids),
        _relation("order_restaurant", orders.select(J.oid(J.field(obj, "restaurant"), '$.id["$oid"]').alias("value")),
                  restaurants.select(J.as_text(J.field(obj, "_id")).alias("value"))),
        _relation("order_item", items.select(J.as_text(F.try_variant_get("i", "$.id", "variant")).alias("value")),
                  menu_items.select(J.oid(F.try_variant_get("i", "$._id", "variant")).alias("value"))),
        _relation("bonus_user", bonus_users.select(F.col("order_user_id").alias("value")), user_ids),
        _relation("outbox_user", outbox.select(J.as_text(J.field(F.col("v"), "user_id")).alias("value")),
                  bonus_users.select(F.col("id").cast("string").alias("value"))),
    ])


KNOWN_FIELDS = {
    "courier_feed": COURIER_FIELDS, "restaurant_feed": RESTAURANT_FIELDS, "delivery_feed": DELIVERY_FIELDS,
    "order_docs": ORDER_FIELDS, "user_docs": USER_FIELDS,
}


def payload_unknown_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level fields the load schema does not know, per source, with counts and first appearance."""
    frames = []
    for source, known in KNOWN_FIELDS.items():
        parsed = _parsed(spark, source_dir, source)
        seen = (F.col("fetched_at") if source.endswith("_feed")
                else J.ext_date(J.field(F.col("obj"), "update_ts")))
        frames.append(parsed.select(F.lit(source).alias("source"), seen.alias("seen"),
                                    F.explode(J.unknown_keys(F.col("obj"), known)).alias("field")))
    return (_union(frames).groupBy("source", "field")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("seen").alias("first_seen")))


def _repeat_stats(source: str, recs: DataFrame, text: str) -> DataFrame:
    # Distinct counts skip rows with a null id, so invalid rows count only as raw rows.  Texts and
    # payloads are counted by their SHA-256 digests, so the shuffle carries 64 characters, not documents.
    recs = recs.withColumn("_text", F.sha2(F.col(text), 256)).withColumn("_payload", F.sha2("payload", 256))
    return recs.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("_id").isNotNull()).alias("valid_rows"),
                    F.count_distinct("_id").alias("distinct_ids"),
                    F.count_distinct("_id", "_text").alias("distinct_texts"),
                    F.count_distinct("_id", "_payload").alias("distinct_payloads")).select(
        F.lit(source).alias("source"), "raw_rows", "valid_rows", "distinct_ids", "distinct_texts",
        "distinct_payloads")


def staging_repeat_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each raw feed repeats: rows, valid rows, distinct ids, texts and payloads."""
    couriers = feed_records(read_raw(spark, source_dir, "courier_feed")).select(
        "record", "payload", F.col("object_id").alias("_id"))
    restaurants = feed_records(read_raw(spark, source_dir, "restaurant_feed")).select(
        "record", "payload", F.col("object_id").alias("_id"))
    deliveries = delivery_records(read_raw(spark, source_dir, "delivery_feed"))
    deliveries = deliveries.select("record", "payload", F.when(F.col("obj").isNotNull(), F.col("delivery_id"))
                                   .alias("_id"))
    orders = order_documents(read_raw(spark, source_dir, "order_docs")).select(
        "doc", "payload", J.oid(J.field(F.col("obj"), "_id")).alias("_id"))
    users = user_documents(read_raw(spark, source_dir, "user_docs")).select(
        "doc", "payload", J.oid(J.field(F.col("obj"), "_id")).alias("_id"))
    return _union([
        _repeat_stats("courier_feed", couriers, "record"),
        _repeat_stats("restaurant_feed", restaurants, "record"),
        _repeat_stats("delivery_feed", deliveries, "record"),
        _repeat_stats("order_docs", orders, "doc"),
        _repeat_stats("user_docs", users, "doc"),
    ])


def late_delivery_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery day, deliveries whose first request window came after that day."""
    recs = valid(delivery_records(read_raw(spark, source_dir, "delivery_feed"))).select(
        "delivery_id", "delivery_ts", "fetched_at", "window_start", "page_offset")
    first = first_per_key(recs, ["delivery_id"], ["fetched_at", "window_start", "page_offset", "delivery_ts"])
    windows = recs.groupBy("delivery_id").agg(F.min("window_start").alias("first_window"))
    per = (first.join(windows, "delivery_id")
           .select(F.to_date("delivery_ts").alias("delivery_date"),
                   F.datediff(F.to_date("first_window"), F.to_date("delivery_ts")).alias("_late_days")))
    return (per.groupBy("delivery_date")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("_late_days") > 0).alias("late"),
                 F.coalesce(F.max(F.when(F.col("_late_days") > 0, F.col("_late_days"))), F.lit(0))
                 .cast("int").alias("max_days_late")))


def page_consistency_check(spark: SparkSession, source_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages of a paged fetch that are short before the last page or repeat earlier records."""
    # A digest stands for the record, so its text is not shuffled.
    feed = read_raw(spark, source_dir, "delivery_feed").withColumn("record", F.sha2("record", 256))
    fetch = ["window_start", "fetched_at"]
    texts = feed.groupBy(*fetch, "page_offset", "record").agg(F.count(F.lit(1)).alias("_c"))
    first_page = texts.groupBy(*fetch, "record").agg(F.min("page_offset").alias("_first_page"))
    texts = texts.join(first_page, [*fetch, "record"])
    pages = texts.groupBy(*fetch, "page_offset").agg(
        F.sum("_c").alias("_records"), F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("page_offset") > F.col("_first_page"), F.col("_c")).otherwise(0)).alias("_earlier"))
    last = F.max("page_offset").over(Window.partitionBy(*fetch))
    pages = (pages.withColumn("records", F.col("_records").cast("int"))
             .withColumn("repeated", (F.col("_records") - F.col("_distinct") + F.col("_earlier")).cast("int"))
             .withColumn("_last", last))
    return (pages.where((F.col("repeated") > 0) | ((F.col("records") != page_size) & (F.col("page_offset") < F.col("_last"))))
            .select(*fetch, "page_offset", "records", "repeated"))


def quarantine_invalid_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that cannot be staged, per distinct text, with the first reason."""
    sources = [
        ("courier_feed", feed_records, "record"), ("restaurant_feed", feed_records, "record"),
        ("delivery_feed", delivery_records, "record"), ("order_docs", order_documents, "doc"),
        ("user_docs", user_documents, "doc"), ("restaurant_docs", restaurant_documents, "doc"),
    ]
    frames = []
    for source, parse, text in sources:
        recs = parse(read_raw(spark, source_dir, source)).where(F.col("reason").isNotNull())
        frames.append(recs.select(F.lit(source).alias("source"), F.col(text).alias("raw"), "reason"))
    rejects = (_union(frames).groupBy("source", "raw")
               .agg(F.first("reason").alias("reason"), F.count(F.lit(1)).alias("rows")))
    path = f"{job_folder(spark, 'quarantine')}/invalid_records"
    overwrite(rejects, path)
    return spark.read.parquet(path).select("source", "raw", "reason", "rows")


def delivery_corrections_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries sent again with changed values: how many payloads, and first versus last."""
    recs = valid(delivery_records(read_raw(spark, source_dir, "delivery_feed"))).select(
        "delivery_id", "payload", "fetched_at", "window_start", "page_offset", "record", "rate", "tip_sum")
    order = ["fetched_at", "window_start", "page_offset", "record"]
    counts = (recs.groupBy("delivery_id").agg(F.count_distinct("payload").cast("int").alias("payloads"))
              .where(F.col("payloads") >= 2))
    cols = ["fetched_at", "rate", "tip_sum"]
    first = first_per_key(recs.select("delivery_id", *order[1:], *cols), ["delivery_id"], order).select(
        "delivery_id", *[F.col(c).alias(f"first_{c}") for c in cols])
    last = last_per_key(recs.select("delivery_id", *order[1:], *cols), ["delivery_id"], order).select(
        "delivery_id", *[F.col(c).alias(f"last_{c}") for c in cols])
    return (counts.join(first, "delivery_id").join(last, "delivery_id")
            .select("delivery_id", "payloads", "first_fetched_at", "last_fetched_at", "first_rate", "last_rate",
                    F.col("first_tip_sum").alias("first_tip"), F.col("last_tip_sum").alias("last_tip")))


def hot_key_report(spark: SparkSession, source_dir: str, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Couriers, addresses and restaurants holding at least 1% of their dimension's rows."""
    deliveries = valid(delivery_records(read_raw(spark, source_dir, "delivery_feed")))
    orders = valid(order_documents(read_raw(spark, source_dir, "order_docs")))
    values = _union([
        deliveries.select(F.lit("courier").alias("dimension"), F.col("courier_id").alias("value")),
        deliveries.select(F.lit("address").alias("dimension"), squash(F.col("address")).alias("value")),
        orders.select(F.lit("restaurant").alias("dimension"), F.col("restaurant_id").alias("value")),
    ]).where(F.col("value").isNotNull())
    counts = values.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))
    # One total per dimension: three rows, so broadcasting them is bounded.
    totals = values.groupBy("dimension").agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(F.broadcast(totals), "dimension")
            .withColumn("share", F.col("rows") / F.col("_total")).where(F.col("share") >= min_share)
            .select("dimension", "value", "rows", "share"))



# --- reference SQL (DuckDB, tables registered as views under their names) ----------------------

PAGE_CONSISTENCY_SQL = """
WITH texts AS (
  SELECT window_start, fetched_at, page_offset, record, count(*) AS c
  FROM delivery_feed GROUP BY ALL),
firsts AS (
  SELECT window_start, fetched_at, record, min(page_offset) AS first_page
  FROM texts GROUP BY ALL),
pages AS (
  SELECT t.window_start, t.fetched_at, t.page_offset, sum(t.c) AS records, count(*) AS distinct_texts,
         sum(CASE WHEN t.page_offset > f.first_page THEN t.c ELSE 0 END) AS earlier
  FROM texts t JOIN firsts f USING (window_start, fetched_at, record) GROUP BY ALL),
marked AS (
  SELECT *, max(page_offset) OVER (PARTITION BY window_start, fetched_at) AS last_page FROM pages)
SELECT window_start, fetched_at, page_offset, CAST(records AS INTEGER) AS records,
       CAST(records - distinct_texts + earlier AS INTEGER) AS repeated
FROM marked
WHERE records - distinct_texts + earlier > 0 OR (records <> 50 AND page_offset < last_page)
"""

LATE_DELIVERY_ARRIVALS_SQL = """
WITH recs AS (
  SELECT record->>'$.delivery_id' AS delivery_id,
         TRY_CAST(record->>'$.delivery_ts' AS TIMESTAMP) AS delivery_ts, window_start, fetched_at, page_offset
  FROM delivery_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$.delivery_id') = 'VARCHAR'
    AND json_type(record, '$.delivery_ts') = 'VARCHAR'),
ok AS (SELECT * FROM recs WHERE delivery_ts IS NOT NULL),
per AS (
  SELECT delivery_id, arg_min(delivery_ts, (fetched_at, window_start, page_offset, delivery_ts)) AS first_ts,
         min(window_start) AS first_window
  FROM ok GROUP BY delivery_id),
days AS (
  SELECT CAST(first_ts AS DATE) AS delivery_date,
         date_diff('day', CAST(first_ts AS DATE), CAST(first_window AS DATE)) AS late_days FROM per)
SELECT delivery_date, count(*) AS deliveries, count(*) FILTER (WHERE late_days > 0) AS late,
       CAST(coalesce(max(late_days) FILTER (WHERE late_days > 0), 0) AS INTEGER) AS max_days_late
FROM days GROUP BY delivery_date
"""


def _required_sql(source: str, text: str, paths: tuple) -> str:
    parts = []
    for path in paths:
        json_path = "$." + ".".join(f'"{p}"' if p.startswith("$") else p for p in path.split("."))
        parts.append(f"SELECT '{source}' AS source, '{path}' AS field, "
                     f"count(*) FILTER (WHERE coalesce(json_type({text}, '{json_path}'), 'NULL') = 'NULL') AS rows "
                     f"FROM {source} WHERE json_valid({text}) AND json_type({text}) = 'OBJECT'")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB, raw tables as views): missing or null required fields per source.
REQUIRED_FIELDS_SQL = "\nUNION ALL\n".join(
    _required_sql(source, TEXT_COLUMN[source], fields) for source, fields in REQUIRED_FIELDS.items())


def _objects(table: str, text: str) -> str:
    return f"(SELECT * FROM {table} WHERE json_valid({text}) AND json_type({text}) = 'OBJECT')"


def _scalar_text(text: str, path: str) -> str:
    return (f"CASE WHEN json_type({text}, '{path}') NOT IN ('OBJECT', 'ARRAY', 'NULL') "
            f"THEN {text}->>'{path}' END")


def _oid_text(text: str, path: str) -> str:
    return (f"CASE WHEN json_type({text}, '{path}.\"$oid\"') = 'VARCHAR' "
            f"THEN {text}->>'{path}.\"$oid\"' END")


def _relation_sql(name: str, child: str, parent: str) -> str:
    return (f"SELECT '{name}' AS relation, count(*) AS dangling_rows, count(DISTINCT value) AS dangling_keys "
            f"FROM ({child}) c WHERE value IS NOT NULL AND value NOT IN "
            f"(SELECT value FROM ({parent}) p WHERE value IS NOT NULL)")


# Reference SQL (DuckDB, raw tables as views): dangling references per relation.
CHECK_REFERENCES_SQL = "\nUNION ALL\n".join([
    _relation_sql("delivery_order",
                  f"SELECT {_scalar_text('record', '$.order_id')} AS value FROM {_objects('delivery_feed', 'record')}",
                  f"SELECT {_oid_text('doc', '$._id')} AS value FROM {_objects('order_docs', 'doc')}"),
    _relation_sql("delivery_courier",
                  f"SELECT {_scalar_text('record', '$.courier_id')} AS value FROM {_objects('delivery_feed', 'record')}",
                  f"SELECT {_scalar_text('record', '$._id')} AS value FROM {_objects('courier_feed', 'record')}"),
    _relation_sql("order_user",
                  f"SELECT {_oid_text('doc', '$.user.id')} AS value FROM {_objects('order_docs', 'doc')}",
                  f"SELECT {_oid_text('doc', '$._id')} AS value FROM {_objects('user_docs', 'doc')}"),
    _relation_sql("order_restaurant",
                  f"SELECT {_oid_text('doc', '$.restaurant.id')} AS value FROM {_objects('order_docs', 'doc')}",
                  f"SELECT {_scalar_text('record', '$._id')} AS value FROM {_objects('restaurant_feed', 'record')}"),
    _relation_sql("order_item",
                  "SELECT CASE WHEN json_type(i, '$.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN i->>'$.id' END AS value "
                  f"FROM (SELECT unnest(CAST(json_extract(doc, '$.order_items[*]') AS JSON[])) AS i "
                  f"FROM {_objects('order_docs', 'doc')} WHERE json_type(doc, '$.order_items') = 'ARRAY')",
                  "SELECT CASE WHEN json_type(m, '$._id.\"$oid\"') = 'VARCHAR' THEN m->>'$._id.\"$oid\"' END AS value "
                  f"FROM (SELECT unnest(CAST(json_extract(doc, '$.menu[*]') AS JSON[])) AS m "
                  f"FROM {_objects('restaurant_docs', 'doc')} WHERE json_type(doc, '$.menu') = 'ARRAY')"),
    _relation_sql("bonus_user", "SELECT order_user_id AS value FROM bonus_users",
                  f"SELECT {_oid_text('doc', '$._id')} AS value FROM {_objects('user_docs', 'doc')}"),
    _relation_sql("outbox_user",
                  f"SELECT {_scalar_text('event_value', '$.user_id')} AS value "
                  f"FROM {_objects('bonus_outbox', 'event_value')}",
                  "SELECT CAST(id AS VARCHAR) AS value FROM bonus_users"),
])


def _unknown_sql(source: str, text: str, known: tuple, seen: str) -> str:
    names = ", ".join(f"'{k}'" for k in known)
    return (f"SELECT '{source}' AS source, k AS field, count(*) AS rows, min(seen) AS first_seen FROM ("
            f"SELECT unnest(json_keys({text})) AS k, {seen} AS seen FROM {_objects(source, text)}) "
            f"WHERE k NOT IN ({names}) GROUP BY k")


def _doc_time(text: str) -> str:
    wrapper = f"{text}->'$.update_ts'"
    return (f"CASE json_type({wrapper}, '$.\"$date\"') "
            f"WHEN 'VARCHAR' THEN TRY_CAST(replace({wrapper}->>'$.\"$date\"', 'Z', '') AS TIMESTAMP) "
            f"WHEN 'UBIGINT' THEN make_timestamp(CAST({wrapper}->>'$.\"$date\"' AS BIGINT) * 1000) "
            f"WHEN 'BIGINT' THEN make_timestamp(CAST({wrapper}->>'$.\"$date\"' AS BIGINT) * 1000) END")


# Reference SQL (DuckDB, raw tables as views): top-level fields the load schema does not know.
PAYLOAD_UNKNOWN_FIELDS_SQL = "\nUNION ALL\n".join(
    _unknown_sql(source, TEXT_COLUMN[source], known,
                 "fetched_at" if source.endswith("_feed") else _doc_time(TEXT_COLUMN[source]))
    for source, known in KNOWN_FIELDS.items())


# Reference SQL (DuckDB, raw tables as views): values holding at least 1% of their dimension's rows.
HOT_KEY_REPORT_SQL = """
WITH deliveries AS (
  SELECT record FROM delivery_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$.delivery_id') = 'VARCHAR'
    AND json_type(record, '$.delivery_ts') = 'VARCHAR' AND TRY_CAST(record->>'$.delivery_ts' AS TIMESTAMP) IS NOT NULL),
orders AS (
  SELECT doc FROM order_docs
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR'
    AND (json_type(doc->'$.update_ts', '$."$date"') IN ('UBIGINT', 'BIGINT')
         OR (json_type(doc->'$.update_ts', '$."$date"') = 'VARCHAR'
             AND TRY_CAST(replace(doc->'$.update_ts'->>'$."$date"', 'Z', '') AS TIMESTAMP) IS NOT NULL))),
vals AS (
  SELECT 'courier' AS dimension,
         CASE WHEN json_type(record, '$.courier_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN record->>'$.courier_id' END AS value
  FROM deliveries
  UNION ALL
  SELECT 'address', lower(trim(regexp_replace(
         CASE WHEN json_type(record, '$.address') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN record->>'$.address' END,
         '\\s+', ' ', 'g'))) FROM deliveries
  UNION ALL
  SELECT 'restaurant', CASE WHEN json_type(doc->'$.restaurant.id', '$."$oid"') = 'VARCHAR'
                            THEN doc->'$.restaurant.id'->>'$."$oid"' END FROM orders),
counts AS (SELECT dimension, value, count(*) AS rows FROM vals WHERE value IS NOT NULL GROUP BY ALL)
SELECT dimension, value, rows, rows / sum(rows) OVER (PARTITION BY dimension) AS share
FROM counts QUALIFY share >= 0.01
"""
