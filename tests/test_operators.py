"""Generic operators against brute-force versions on small built rows."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from routehouse.operators.dedup import absent_rows, change_rows, first_per_key, insert_if_absent
from routehouse.operators.history import asof_join, versions_from_runs, with_validity
from routehouse.operators.keys import assign_ids
from routehouse.operators.quantiles import exact_percentile_disc
from routehouse.plans.reports import sessions


def test_assign_ids_are_contiguous_and_follow_the_order(spark):
    rows = [(f"k{i:04d}",) for i in random.Random(3).sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    out = sorted((r.k, r.id) for r in assign_ids(df, ["k"], start=41, partitions=5).collect())
    assert [i for _, i in out] == list(range(42, 342))


def test_ids_stay_unique_on_tables_large_enough_to_be_sampled(spark):
    rows = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.repeat(F.lit("x"), 20).alias("other"))
    got = assign_ids(rows, ["k"], partitions=8).agg(F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(got) == (400_000, 1, 400_000)


def test_insert_if_absent_keeps_one_row_per_new_key(spark):
    stored = spark.createDataFrame([("a", 1), (None, 2)], "k string, n int")
    batch = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), (None, 2), (None, 3)], "k string, n int")
    assert sorted(map(str, insert_if_absent(batch, stored, ["k", "n"]).collect())) == ["Row(k='a', n=2)", "Row(k=None, n=3)"]


def test_versions_that_start_together_match_an_event_once(spark):
    start = datetime(2023, 1, 5)
    versions = spark.createDataFrame([("k", "a", start, start), ("k", "b", start, datetime(2999, 1, 1))],
                                     "k string, v string, startdate timestamp_ntz, enddate timestamp_ntz")
    events = spark.createDataFrame([("k", datetime(2023, 1, 1)), ("k", start)], "e string, ts timestamp_ntz")
    got = asof_join(events, "e", "ts", with_validity(versions, "k"), "k", [("v", "v")]).orderBy("ts").collect()
    assert [r.v for r in got] == ["a", "b"]


def test_first_per_key_takes_the_smallest_order_and_keeps_the_row(spark):
    rows = [("a", 2, "x"), ("a", 1, "y"), ("a", 1, "z"), ("b", None, "n"), ("b", 3, "m")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r.k: (r.o, r.v) for r in first_per_key(df, ["k"], ["o", "v"]).collect()}
    assert got == {"a": (1, "y"), "b": (None, "n")}


def test_change_rows_keeps_reversions(spark):
    rows = [("u", 1, "A"), ("u", 2, "A"), ("u", 3, "B"), ("u", 4, "A"), ("v", 1, None), ("v", 2, None)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = sorted((r.k, r.t) for r in change_rows(df, "k", ["t"], "v").collect())
    assert got == [("u", 1), ("u", 3), ("u", 4), ("v", 1)]


def test_versions_split_by_time_not_arrival(spark):
    # A@1, C@10 loaded first, B@5 arrives late: history is A [1, 5), B [5, 10), C [10, open).
    t = lambda d: datetime(2022, 7, d)
    rows = [("u", "A", t(1)), ("u", "C", t(10)), ("u", "B", t(5)), ("w", "X", t(2)), ("w", "X", t(3))]
    df = spark.createDataFrame(rows, "k string, name string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in versions_from_runs(df, "k", ["name"], "ts", ["ts", "name"]).collect())
    assert got == [("u", "A", t(1), t(5)), ("u", "B", t(5), t(10)), ("u", "C", t(10), datetime(2999, 1, 1)),
                   ("w", "X", t(2), datetime(2999, 1, 1))]


def test_asof_join_takes_latest_start_else_earliest(spark):
    t = lambda d: datetime(2022, 7, d)
    versions = spark.createDataFrame([("c", t(5), t(9)), ("c", t(9), datetime(2999, 1, 1))],
                                     "key string, startdate timestamp_ntz, enddate timestamp_ntz")
    facts = spark.createDataFrame([("f1", "c", t(1)), ("f2", "c", t(5)), ("f3", "c", t(9)), ("f4", "x", t(9))],
                                  "id string, key string, ts timestamp_ntz")
    out = asof_join(facts, "key", "ts", with_validity(versions, "key"), "key", [("startdate", "start")])
    got = {r.id: r.start for r in out.collect()}
    assert got == {"f1": t(5), "f2": t(5), "f3": t(9), "f4": None}


def test_exact_percentile_matches_sorted_position(spark):
    rng = random.Random(7)
    rows = [(g, rng.choice([rng.random() * 100, 5.0])) for g in "abc" for _ in range(rng.randint(1, 400))]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in ("0.5", "0.9", "0.99"):
        got = {r.g: r.p for r in exact_percentile_disc(df, ["g"], "v", q, F.floor(F.col("_v") / 10), "p").collect()}
        for g in "abc":
            values = sorted(v for gg, v in rows if gg == g)
            k = max(1, math.ceil(Decimal(q) * len(values)))
            assert got[g] == values[k - 1]


def brute_sessions(rows, gap=timedelta(minutes=45)):
    out = []
    for c in sorted({r[0] for r in rows}):
        times = sorted((r[1], r[2]) for r in rows if r[0] == c)
        start = prev = times[0][0]
        n, value = 0, Decimal(0)
        for ts, s in times:
            if ts - prev > gap:
                out.append((c, start, prev, n, value))
                start, n, value = ts, 0, Decimal(0)
            n, value, prev = n + 1, value + s, ts
        out.append((c, start, prev, n, value))
    return sorted(out)


def test_sessions_match_brute_force_across_midnight(spark):
    rng = random.Random(11)
    base = datetime(2022, 7, 1, 22, 0)
    rows = []
    for c in ("hot", "c2", "c3"):
        ts = base
        for _ in range(150 if c == "hot" else 20):
            ts += timedelta(minutes=rng.choice([0, 10, 45, 46, 90, 30]))
            rows.append((c, ts, Decimal(rng.randint(1, 500))))
    df = spark.createDataFrame(rows, "courier_id string, delivery_ts timestamp_ntz, sum decimal(14,2)")
    got = sorted((r.courier_id, r.session_start, r.session_end, r.deliveries, r.order_value)
                 for r in sessions(df).collect())
    assert got == brute_sessions(rows)


def test_first_batch_is_not_compared(spark, capsys):
    batch = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    stored = batch.where("k IS NULL")
    assert [r.k for r in absent_rows(batch, stored, ["k"]).collect()] == ["a"]
    absent_rows(batch, stored.limit(0), ["k"]).explain()
    assert "Join" not in capsys.readouterr().out
