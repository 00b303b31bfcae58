"""Raw rows parsed into typed records, each with the reason it cannot be staged.

Every function keeps all input rows and adds ``reason``: null for a valid
record, else the first failing check (``invalid_json``, ``missing_id`` or
``bad_time``).  Typed fields are read from one parse of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehouse.functions import jsonpaths as J

# Top-level fields the loads know, per source.
COURIER_FIELDS = ("_id", "name")
RESTAURANT_FIELDS = ("_id", "name")
DELIVERY_FIELDS = ("order_id", "order_ts", "delivery_id", "courier_id", "address",
                   "delivery_ts", "rate", "sum", "tip_sum")
ORDER_FIELDS = ("_id", "update_ts", "date", "user", "restaurant", "statuses", "order_items",
                "cost", "payment", "bonus_payment", "bonus_grant", "final_status")
USER_FIELDS = ("_id", "update_ts", "registration_ts", "name", "login")
RESTAURANT_DOC_FIELDS = ("_id", "update_ts", "name", "menu")

DELIVERY_ENVELOPE = ("delivery_id", "delivery_ts")
DOCUMENT_ENVELOPE = ("_id", "update_ts")


def _reason(obj: Column, ident: Column, ts: Column | None = None) -> Column:
    out = F.when(obj.isNull(), F.lit("invalid_json")).when(ident.isNull(), F.lit("missing_id"))
    if ts is not None:
        out = out.when(ts.isNull(), F.lit("bad_time"))
    return out


def feed_records(feed: DataFrame) -> DataFrame:
    """Courier or restaurant snapshot rows: ``object_id``, ``name``, ``payload``."""
    parsed = J.with_object(feed, "record")
    obj = F.col("obj")
    ident = J.as_string(J.field(obj, "_id"))
    return parsed.select(
        "fetched_at", "page_offset", "record", "obj",
        _reason(obj, ident).alias("reason"),
        ident.alias("object_id"),
        J.as_string(J.field(obj, "name")).alias("name"),
        J.payload(obj, ["_id"]).alias("payload"),
    )


def delivery_records(feed: DataFrame) -> DataFrame:
    """Delivery rows with typed fields; ``rate``/``sum``/``tip_sum`` are null when bad."""
    obj = F.col("obj")
    parsed = J.with_values(J.with_object(feed, "record"), _ident=J.as_string(J.field(obj, "delivery_id")),
                           _ts=J.timestamp_text(J.field(obj, "delivery_ts")))
    ident, ts = F.col("_ident"), F.col("_ts")
    return parsed.select(
        "window_start", "fetched_at", "page_offset", "record", "obj",
        _reason(obj, ident, ts).alias("reason"),
        ident.alias("delivery_id"),
        ts.alias("delivery_ts"),
        J.payload(obj, DELIVERY_ENVELOPE).alias("payload"),
        J.as_text(J.field(obj, "order_id")).alias("order_id"),
        J.as_text(J.field(obj, "order_ts")).alias("order_ts_text"),
        J.as_text(J.field(obj, "courier_id")).alias("courier_id"),
        J.as_text(J.field(obj, "address")).alias("address"),
        J.integer(J.field(obj, "rate")).alias("rate"),
        J.money(J.field(obj, "sum")).alias("sum"),
        J.money(J.field(obj, "tip_sum")).alias("tip_sum"),
    )


def valid(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNull())


def _document_base(docs: DataFrame) -> tuple[DataFrame, Column, Column]:
    obj = F.col("obj")
    parsed = J.with_values(J.with_object(docs, "doc"), _ident=J.oid(J.field(obj, "_id")), _ts=J.ext_date(J.field(obj, "update_ts")))
    return parsed, F.col("_ident"), F.col("_ts")


def order_documents(docs: DataFrame) -> DataFrame:
    """Order document versions with the fields the warehouse and reports read."""
    parsed, ident, ts = _document_base(docs)
    obj = F.col("obj")
    statuses = F.try_variant_get(J.field(obj, "statuses"), "$", "array<variant>")
    items = F.try_variant_get(J.field(obj, "order_items"), "$", "array<variant>")
    return parsed.select(
        "doc", "obj",
        _reason(obj, ident, ts).alias("reason"),
        ident.alias("object_id"),
        ts.alias("update_ts"),
        J.payload(obj, DOCUMENT_ENVELOPE).alias("payload"),
        J.oid(J.field(obj, "user"), '$.id["$oid"]').alias("user_id"),
        J.oid(J.field(obj, "restaurant"), '$.id["$oid"]').alias("restaurant_id"),
        J.path_string(J.field(obj, "statuses"), "$[0].status").alias("first_status"),
        J.as_string(J.field(obj, "final_status")).alias("final_status"),
        J.ext_date(J.field(obj, "date")).alias("order_date"),
        J.number(J.field(obj, "cost")).alias("cost"),
        J.number(J.field(obj, "payment")).alias("payment"),
        J.number(J.field(obj, "bonus_payment")).alias("bonus_payment"),
        J.number(J.field(obj, "bonus_grant")).alias("bonus_grant"),
        F.transform(statuses, lambda s: F.struct(
            J.path_string(s, "$.status").alias("status"),
            J.ext_date(F.try_variant_get(s, "$.dttm", "variant")).alias("dttm"),
        )).alias("statuses"),
        F.transform(items, lambda i: F.struct(
            J.as_text(F.try_variant_get(i, "$.id", "variant")).alias("id"),
            J.path_string(i, "$.name").alias("name"),
            J.number(F.try_variant_get(i, "$.price", "variant")).alias("price"),
            J.integer(F.try_variant_get(i, "$.quantity", "variant")).alias("quantity"),
        )).alias("items"),
    )


def user_documents(docs: DataFrame) -> DataFrame:
    """User document versions: ``object_id``, ``update_ts``, ``name``, ``login``."""
    parsed, ident, ts = _document_base(docs)
    obj = F.col("obj")
    return parsed.select(
        "doc", "obj",
        _reason(obj, ident, ts).alias("reason"),
        ident.alias("object_id"),
        ts.alias("update_ts"),
        J.payload(obj, DOCUMENT_ENVELOPE).alias("payload"),
        J.as_string(J.field(obj, "name")).alias("name"),
        J.as_string(J.field(obj, "login")).alias("login"),
        J.ext_date(J.field(obj, "registration_ts")).alias("registration_ts"),
    )


def restaurant_documents(docs: DataFrame) -> DataFrame:
    """Restaurant documents with their menus."""
    parsed, ident, ts = _document_base(docs)
    obj = F.col("obj")
    menu = F.try_variant_get(J.field(obj, "menu"), "$", "array<variant>")
    return parsed.select(
        "doc", "obj",
        _reason(obj, ident, ts).alias("reason"),
        ident.alias("object_id"),
        ts.alias("update_ts"),
        J.payload(obj, DOCUMENT_ENVELOPE).alias("payload"),
        J.as_string(J.field(obj, "name")).alias("name"),
        F.transform(menu, lambda i: F.struct(
            J.oid(F.try_variant_get(i, "$._id", "variant")).alias("id"),
            J.path_string(i, "$.name").alias("name"),
            J.path_string(i, "$.category").alias("category"),
            J.number(F.try_variant_get(i, "$.price", "variant")).alias("price"),
        )).alias("menu"),
    )


def outbox_events(outbox: DataFrame) -> DataFrame:
    """Outbox rows with the event value parsed; ``value`` is null when it is not an object."""
    parsed = J.with_object(outbox, "event_value", "value")
    v = F.col("value")
    return parsed.select(
        "id", "event_ts", "event_type", "event_value", "value",
        J.integer(J.field(v, "user_id"), "bigint").alias("user_id"),
    )
