"""The delivery fact and ledger on the small raw tables, against a plain-Python reading of the rules."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from routehouse.plans import facts, ledger, reports

OPEN = datetime(2999, 1, 1)


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def obj(text):
    try:
        value = json.loads(text, parse_float=Decimal)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def ext_date(value):
    if not isinstance(value, dict) or "$date" not in value:
        return None
    d = value["$date"]
    if isinstance(d, bool):
        return None
    if isinstance(d, (int, Decimal)):
        return datetime(1970, 1, 1) + timedelta(milliseconds=int(d))
    if isinstance(d, str):
        try:
            return datetime.fromisoformat(d.replace("Z", ""))
        except ValueError:
            return None
    return None


def oid(value):
    return value["$oid"] if isinstance(value, dict) and isinstance(value.get("$oid"), str) else None


def versions(rows):
    """rows: (key, name_tuple, start, *tiebreak) -> {key: [(start, names)]} as runs."""
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    out = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[2], *r[3:]))
        runs = []
        for r in rs:
            if not runs or runs[-1][1] != r[1]:
                runs.append((r[2], r[1]))
        out[key] = runs
    return out


def asof(runs, ts):
    if not runs:
        return None
    chosen = runs[0]
    for run in runs:
        if run[0] <= ts:
            chosen = run
    return chosen


def integer(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def money(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = Decimal(str(v).strip())
    except ArithmeticError:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 12 else None


def brute_fact(folder):
    users = []
    for r in load(folder, "user_docs"):
        o = obj(r["doc"])
        if o and oid(o.get("_id")) and ext_date(o.get("update_ts")) and isinstance(o.get("name"), str) \
                and isinstance(o.get("login"), str):
            users.append((oid(o["_id"]), (o["name"], o["login"]), ext_date(o["update_ts"]), o["name"], o["login"]))
    user_runs = versions(users)

    def feed_runs(name):
        rows = []
        for r in load(folder, name):
            o = obj(r["record"])
            if o and isinstance(o.get("_id"), str) and isinstance(o.get("name"), str):
                rows.append((o["_id"], o["name"], r["fetched_at"], r["page_offset"], o["name"]))
        return versions(rows)

    rest_runs, courier_runs = feed_runs("restaurant_feed"), feed_runs("courier_feed")
    order_keys = set()
    for r in load(folder, "order_docs"):
        o = obj(r["doc"])
        if not (o and oid(o.get("_id")) and ext_date(o.get("update_ts"))):
            continue
        ts = ext_date(o["update_ts"])
        statuses = o.get("statuses")
        status = statuses[0].get("status") if isinstance(statuses, list) and statuses and isinstance(statuses[0], dict) else None
        user = oid((o.get("user") or {}).get("id")) if isinstance(o.get("user"), dict) else None
        rest = oid((o.get("restaurant") or {}).get("id")) if isinstance(o.get("restaurant"), dict) else None
        if isinstance(status, str) and asof(user_runs.get(user), ts) and asof(rest_runs.get(rest), ts):
            order_keys.add(oid(o["_id"]))
    best = {}
    for r in load(folder, "delivery_feed"):
        o = obj(r["record"])
        if not o or not isinstance(o.get("delivery_id"), str) or not isinstance(o.get("delivery_ts"), str):
            continue
        try:
            ts = datetime.fromisoformat(o["delivery_ts"])
        except ValueError:
            continue
        rate, s, tip = integer(o.get("rate")), money(o.get("sum")), money(o.get("tip_sum"))
        address = o.get("address")
        courier = asof(courier_runs.get(o.get("courier_id")), ts)
        if rate is None or s is None or tip is None or address is None or o.get("order_id") not in order_keys \
                or courier is None:
            continue
        row = (o["delivery_id"], ts, o["order_id"], o["courier_id"], courier[0], str(address), rate, s, tip)
        order = (r["fetched_at"], r["window_start"], r["page_offset"], tip, rate)
        if o["delivery_id"] not in best or order < best[o["delivery_id"]][0]:
            best[o["delivery_id"]] = (order, row)
    return sorted(row for _, row in best.values())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_delivery_fact_matches_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = sorted(tuple(r) for r in facts.fact_deliveries(spark, folder).collect())
    assert got == brute_fact(folder)


def test_delivery_fact_on_odd_rows(spark, data_dir):
    folder = data_dir.rstrip("/") + "/odd"
    got = sorted(tuple(r) for r in facts.fact_deliveries(spark, folder).collect())
    assert got == brute_fact(folder)


def test_ledger_totals_equal_fact_totals(spark, small):
    rows = reports.ledger_fact_reconciliation(spark, small).collect()
    assert rows and all(r.matches for r in rows)


def test_ledger_is_one_row_per_courier_month(spark, small):
    df = ledger.courier_ledger(spark, small)
    assert df.count() == df.select("courier_id", "settlement_year", "settlement_month").distinct().count()


def test_corrections_merge_equals_last_record_and_is_repeatable(spark, small):
    from routehouse.plans.facts import Inputs, last_passing, merge_corrections
    from routehouse.session import job_folder
    from pyspark.sql import functions as F

    checked = Inputs.load(spark, small).checked()
    expected = sorted(tuple(r) for r in last_passing(checked).collect())
    assert sorted(tuple(r) for r in facts.fact_deliveries_corrected(spark, small).collect()) == expected
    table = f"{job_folder(spark, 'merge_twice')}/deliveries"
    passing = checked.where(F.col("check").isNull())
    merge_corrections(spark, table, passing)
    merge_corrections(spark, table, passing)
    got = spark.read.parquet(table).select(*facts.FACT_COLUMNS)
    assert sorted(tuple(r) for r in got.collect()) == expected
