"""The product sales fact against plain Python over the raw documents."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from routehouse.plans.sales import fact_product_sales, product_sales
from routehouse.session import job_folder
from routehouse.sources.raw import read_raw


def moment(value):
    """An Extended JSON date as wall time."""
    value = value["$date"]
    return datetime.fromisoformat(value.rstrip("Z")) if isinstance(value, str) else datetime(1970, 1, 1) + timedelta(milliseconds=value)


def documents(spark, folder, name, column):
    for row in read_raw(spark, folder, name).select(column).collect():
        try:
            doc = json.loads(row[0], parse_float=Decimal)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            yield doc


def expected_sales(spark, folder):
    orders, menus, points = {}, defaultdict(list), defaultdict(lambda: [Decimal(0), Decimal(0)])
    for doc in documents(spark, folder, "order_docs", "doc"):
        version = (moment(doc["update_ts"]), doc.get("bonus_grant") or 0)
        if doc["_id"]["$oid"] not in orders or version > orders[doc["_id"]["$oid"]][0]:
            orders[doc["_id"]["$oid"]] = (version, doc)
    for doc in documents(spark, folder, "restaurant_docs", "doc"):
        menus[doc["_id"]["$oid"]].append((moment(doc["update_ts"]), doc["name"], doc["menu"]))
    for event in documents(spark, folder, "bonus_outbox", "event_value"):
        for p in event.get("product_payments") or []:
            sums = points[event.get("order_id"), p["product_id"]]
            sums[0] += Decimal(p.get("bonus_grant") or 0)
            sums[1] += Decimal(p.get("bonus_payment") or 0)
    cents = lambda x: Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)
    out = {}
    for order_id, (_, doc) in orders.items():
        if doc.get("final_status") != "CLOSED":
            continue
        ts, restaurant = moment(doc["date"]), (doc.get("restaurant") or {}).get("id", {}).get("$oid")
        versions = sorted(menus.get(restaurant, []), key=lambda m: m[:2])
        menu = next((m for m in reversed(versions) if m[0] <= ts), versions[0] if versions else (None, None, []))[2]
        sold = defaultdict(lambda: [0, Decimal(0)])
        for item in doc.get("order_items") or []:
            if item.get("id") is not None:
                sold[item["id"]][0] += item.get("quantity") or 0
                sold[item["id"]][1] += Decimal(item.get("price") or 0) * (item.get("quantity") or 0)
        for product, (quantity, amount) in sold.items():
            listed = next((m for m in menu if m["_id"]["$oid"] == product), {})
            granted, spent = points.get((order_id, product), (0, 0))
            out[order_id, product] = (ts, restaurant, listed.get("name"), listed.get("category"), quantity, cents(amount), cents(granted), cents(spent))
    return out


def test_sales_equal_the_documents_and_repeat(spark, small):
    table = f"{job_folder(spark, 'sales')}/sales"
    found = {tuple(r)[:2]: tuple(r)[2:] for r in fact_product_sales(spark, small, table).collect()}
    assert found == expected_sales(spark, small) and found
    files = set(spark.read.parquet(table).inputFiles())
    again = {tuple(r)[:2]: tuple(r)[2:] for r in fact_product_sales(spark, small, table).collect()}
    # Nothing is rewritten, and nothing but empty files can have been added.
    assert again == found and files <= set(spark.read.parquet(table).inputFiles())


def test_no_growing_table_is_broadcast(spark, small, capsys):
    product_sales(spark, small).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
