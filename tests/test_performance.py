"""Vehicles and margins against plain Python over the delivery fact."""

import json
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from routehouse.plans import performance
from routehouse.plans.ledger import delivery_payout
from routehouse.plans.facts import fact_deliveries
from routehouse.sources.raw import read_raw
from routehouse.sources.records import order_documents, valid

CENT = Decimal("0.01")


def rounded(x):
    return Decimal(x).quantize(CENT, ROUND_HALF_UP)


def priced(spark, folder):
    payouts = {r.delivery_id: r.payout or Decimal(0) for r in delivery_payout(spark, folder).collect()}
    return [(r, payouts[r.delivery_id]) for r in fact_deliveries(spark, folder).collect()]


def latest(spark, folder, wanted):
    """The wanted field of each order's latest document that has it."""
    docs = valid(order_documents(read_raw(spark, folder, "order_docs"))).select("object_id", "update_ts", "bonus_grant", "order_date", "restaurant_id")
    out = {}
    for r in sorted(docs.collect(), key=lambda r: (r.update_ts, r.bonus_grant or 0)):
        if wanted == "order_date" or r[wanted] is not None:
            out[r.object_id] = r[wanted]
    return out


def test_vehicles_by_month(spark, small):
    vehicles = {}
    for r in sorted(read_raw(spark, small, "courier_feed").collect(), key=lambda r: (r.fetched_at, r.page_offset)):
        try:
            record = json.loads(r.record)
        except ValueError:
            continue
        if isinstance(record, dict) and isinstance(record.get("vehicle"), str):
            vehicles[record["_id"]] = record["vehicle"]
    dates, groups = latest(spark, small, "order_date"), defaultdict(list)
    for r, payout in priced(spark, small):
        groups[vehicles.get(r.courier_id), r.delivery_ts.date().replace(day=1)].append((r, payout))
    found = {(r.vehicle, r.month): r for r in performance.vehicle_performance_monthly(spark, small).collect()}
    assert set(found) == set(groups) and len({v for v, _ in found}) > 1
    for key, rows in groups.items():
        got = found[key]
        minutes = [(r.delivery_ts - dates[r.order_key]).total_seconds() / 60 for r, _ in rows if dates[r.order_key]]
        assert (got.couriers, got.deliveries) == (len({r.courier_id for r, _ in rows}), len(rows))
        assert abs(got.avg_minutes - sum(minutes) / len(minutes)) < 1e-6 if minutes else got.avg_minutes is None
        assert got.rate_avg == rounded(Decimal(sum(r.rate for r, _ in rows)) / len(rows))
        assert got.reward == rounded(sum(p + r.tip_sum * Decimal("0.95") for r, p in rows))


def test_margins_by_month(spark, small):
    restaurants, groups = latest(spark, small, "restaurant_id"), defaultdict(list)
    for r, payout in priced(spark, small):
        groups[restaurants[r.order_key], r.delivery_ts.date().replace(day=1)].append((r, payout))
    found = {(r.restaurant_id, r.month): tuple(r)[2:] for r in performance.restaurant_margin_monthly(spark, small).collect()}
    expected = {}
    for key, rows in groups.items():
        fees = [r.sum * Decimal("0.25") for r, _ in rows]
        margins = [fee - p + r.tip_sum * Decimal("0.05") for fee, (r, p) in zip(fees, rows)]
        expected[key] = (len(rows), rounded(sum(r.sum for r, _ in rows)), rounded(sum(fees)), rounded(sum(p for _, p in rows)),
                         rounded(sum(margins)), sum(m < 0 for m in margins))
    assert found == expected


def test_vehicles_are_kept_when_records_repeat_or_come_late(spark, tmp_path):
    # Invented couriers: one changes vehicle, one loses it in a later record, one never has any.
    def feed(*rows):
        return spark.createDataFrame([(datetime(2023, 1, day), 0, json.dumps({"_id": k, **rest})) for day, k, rest in rows],
                                     "fetched_at timestamp_ntz, page_offset int, record string")

    def stored():
        return {r.courier_id: r.vehicle for r in spark.read.parquet(path).select("courier_id", F.col("vehicle")).collect()}

    path = str(tmp_path / "vehicles")
    first = feed((1, "a", {"vehicle": "bike"}), (2, "a", {"vehicle": "car"}), (1, "b", {"vehicle": "bike"}), (2, "b", {"vehicle": None}), (2, "c", {}))
    assert performance.update_vehicles(spark, path, first) == 1
    assert stored() == {"a": "car", "b": "bike", "c": None}
    assert performance.update_vehicles(spark, path, first) == 0
    assert performance.update_vehicles(spark, path, feed((1, "a", {"vehicle": "scooter"}))) == 0
    assert performance.update_vehicles(spark, path, feed((3, "c", {"vehicle": "car"}), (3, "d", {}))) == 1
    assert stored() == {"a": "car", "b": "bike", "c": "car", "d": None}
